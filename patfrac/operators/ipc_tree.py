"""The IPC tree: sections, classes, subclasses, main groups and single codes.

``H04W 072/04`` lies under ``H``, ``H04``, ``H04W``, ``H04W72`` and ``H04W72/04``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patfrac.functions.keys import pct_key, valid_key
from patfrac.operators.counts import countable_rows, matched_shares
from patfrac.operators.keys import build_keys
from patfrac.operators.selection import PCT_OFFICE, filter_office, ipc_codes

# Section, class and subclass, a main group of one to four digits that is not zero, and a subgroup.
CODE = r"^([A-H][0-9]{2}[A-Z])\s*(?=[0-9]{1,4}/)0*([1-9][0-9]*/[0-9]{2,6})\z"


def tree_nodes(codes: Column) -> Column:
    """Distinct ``level, node`` above and at a list of codes; text that doesn't read as a code is ignored."""
    plain = F.transform(F.filter(codes, lambda c: c.rlike(CODE)), lambda c: F.regexp_replace(c, CODE, "$1$2"))
    node = lambda level, text: F.struct(F.lit(level).alias("level"), text.alias("node"))
    above = lambda c: F.array(
        node(1, F.substring(c, 1, 1)), node(2, F.substring(c, 1, 3)), node(3, F.substring(c, 1, 4)), node(4, F.substring_index(c, "/", 1)), node(5, c)
    )
    return F.array_distinct(F.flatten(F.transform(F.array_distinct(plain), above)))


def patent_nodes(pubs: DataFrame, office: str = PCT_OFFICE) -> DataFrame:
    """``pct_nbr, level, node``: every node that a patent's records lie under, once."""
    nodes = filter_office(pubs, office).where("filing_date is not null").select(pct_key(F.col("publication_number")).alias("pct_nbr"), F.explode(tree_nodes(ipc_codes())).alias("n"))
    return nodes.where(valid_key(F.col("pct_nbr"))).select("pct_nbr", "n.*").distinct()


def patent_shares(pubs: DataFrame, clean: DataFrame, office: str = PCT_OFFICE) -> DataFrame:
    """Countable shares per patent and inventor country, over all patents of the office."""
    keys = build_keys(filter_office(pubs, office).select("publication_number", "filing_date"))
    return countable_rows(matched_shares(clean, keys))


def tree_counts(shares: DataFrame, nodes: DataFrame) -> DataFrame:
    """Fractional counts of every node, as if it were a sector of its own.

    Patents come with one row per country, however many inventors they have, and
    sums are combined inside each task, so the largest sections cost as little as any.
    """
    return shares.join(nodes, "pct_nbr").groupBy("level", "node", F.col("ctry_code").alias("inventor_country"), "filing_year").agg(
        F.sum("inv_share").alias("fractional_patents")
    )
