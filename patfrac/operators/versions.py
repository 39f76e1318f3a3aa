"""Versioned publication feeds: latest versions, changes between versions, arrival lag.

The feed re-delivers publications with corrected filing dates or IPC lists and
repeats some rows exactly.  The current version of a publication number is the
row with the greatest ``ingested_at``; choosing it is a grouped ``max`` over a
struct led by ``ingested_at``, which combines partially inside each task and
does not depend on the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patfrac.operators.selection import PCT_OFFICE, filter_office

MICROS_PER_DAY = 86_400_000_000


def latest_versions(pubs: DataFrame, key: str = "publication_number", order: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value, all columns copied.

    Rows tying on (key, order) are copies of one record; should they differ,
    the largest row wins, so the result is still deterministic.
    """
    rest = [c for c in pubs.columns if c not in (key, order)]
    latest = F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_v")
    return pubs.groupBy(key).agg(latest).select(key, *[F.col(f"_v.{c}").alias(c) for c in [order, *rest]]).select(
        *pubs.columns
    )


def upsert_latest(current: DataFrame, batch: DataFrame, key: str = "publication_number") -> DataFrame:
    """Merge a batch into a current table: a later version replaces an earlier one, never the reverse.

    Reapplying a batch yields the same table (the latest version is already in it).
    """
    return latest_versions(current.unionByName(batch.select(*current.columns)), key)


def version_changes(pubs: DataFrame) -> DataFrame:
    """Publication numbers delivered with different content, and what changed.

    Rows equal in publication number and ``ingested_at`` are copies of one
    record, so the distinct versions of a number are its distinct arrival
    times, and copies never add a distinct date or IPC list.  One aggregate
    over four narrow columns therefore replaces a whole-row dedupe: titles and
    abstracts are never shuffled.  A null date or list counts as a value.
    """
    return (
        pubs.groupBy("publication_number")
        .agg(
            F.count_distinct("ingested_at").alias("n_versions"),
            (F.count_distinct(F.struct("filing_date")) > 1).alias("filing_date_changed"),
            (F.count_distinct(F.struct("ipc")) > 1).alias("ipc_changed"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("n_versions") >= 2)
    )


def arrival_lateness(pubs: DataFrame, office: str = PCT_OFFICE) -> DataFrame:
    """Per publication year: records, largest lag in days and records arriving early.

    The lag is the whole number of days (rounded down) from the publication
    date at midnight UTC to ``ingested_at``; invalid dates are left out.
    """
    date = F.try_to_date(F.col("publication_date").cast("string"), "yyyyMMdd")
    lag_micros = F.unix_micros(F.col("ingested_at")) - F.unix_date(date).cast("bigint") * F.lit(MICROS_PER_DAY)
    lag_days = F.floor(lag_micros / F.lit(float(MICROS_PER_DAY))).cast("bigint")
    rows = filter_office(pubs, office).select(
        F.substring(F.col("publication_date").cast("string"), 1, 4).cast("int").alias("publication_year"),
        lag_days.alias("lag_days"),
        date.alias("_d"),
    ).where(F.col("_d").isNotNull())
    return rows.groupBy("publication_year").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.max("lag_days").alias("max_lag_days"),
        F.count_if(F.col("lag_days") < 0).alias("n_negative"),
    )
