"""patfrac: fractional patent counts by inventor country, built on Spark.

The library selects international (PCT, office ``WO``) patent publications of a
technology sector from their IPC codes, turns publication numbers into the join
key of an inventor file, links the inventor rows, and counts each patent
fractionally by inventor country and filing year.  Around that core sit the
report tables (country-group series, shares, rankings), coverage diagnostics,
loaders for delimited inventor files, version handling for a publication feed
that delivers corrections, and streaming jobs that keep counts current.

Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function
built from native Spark expressions; rule tables are compiled on the driver into
column expressions, never into Python UDFs.
"""

__version__ = "0.1.0"
