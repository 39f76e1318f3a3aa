"""A filter of fixed size for rows that a join will need, applied before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 17  # of 64 bits each


def may_hold(nodes: DataFrame, node: str) -> Column:
    """A filter of fixed size that lets all ``nodes`` through and few others; nodes are hashes."""
    place = F.pmod(node, F.lit(64 * FILTER_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    table = ["0"] * FILTER_WORDS
    for row in nodes.groupBy(F.floor(place / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).collect():
        table[row.word] = str(row.bits)
    words = F.split(F.lit(" ".join(table)), " ").cast("array<bigint>")
    return F.getbit(F.get(words, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1
