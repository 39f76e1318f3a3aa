"""Find passwords, tokens and keys in documents.

Known forms are found by pattern.  Other candidates are long runs of code
characters.  A battery of tests compares each with random characters of its
inferred encoding: chi-squared for equal use of the alphabet, runs of character
classes, and correlation of neighbouring characters.  Ordinary long words pass
by chance, the more so the shorter they are; runs of letters of one case show how
many do, and per length band a candidate must reach the score at which such false
finds stay below ``FALSE_SHARE`` of all finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patfrac.llm.quality_rules import with_value
from patfrac.llm.spans import SPAN, count_kind, masked, match_spans, written

_ASSIGN = "(?:(?i)password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
_ACCESS = "AKIA[A-Z0-9]{12,}"
_HEX = "[0-9a-f]{32,}"
_CODE = "[A-Za-z0-9+/_-]{20,}"

KINDS = ("assign", "access", "hex")
FALSE_SHARE = 0.05
STEPS = 100  # score steps between 0 and 1


def base_spans(text: Column) -> Column:
    """Spans of known forms by place, then kind."""
    long_value = lambda s: F.length(F.regexp_extract(s["value"], _ASSIGN, 1)) >= 8
    found = F.concat(
        F.filter(match_spans(text, "assign", _ASSIGN), long_value), match_spans(text, "access", _ACCESS), match_spans(text, "hex", _HEX)
    )
    order = lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("k"), s.alias("s"))
    return F.transform(F.sort_array(F.transform(found, order)), lambda o: o["s"])


def randomness(value: Column) -> Column:
    """Probability, roughly, that random characters of the inferred encoding look at least as regular as the value does."""
    sizes = (
        F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(value.rlike("^([a-z]+|[A-Z]+)$"), 26)
        .when(value.rlike("^([A-Z0-9]+|[a-z0-9]+)$"), 36).when(value.rlike("^[A-Za-z0-9]+$"), 62).otherwise(64)
    )
    n = F.length(value).cast("double")
    chars = F.filter(F.split(value, ""), lambda c: c != "")
    squares = F.aggregate(
        F.array_distinct(chars), F.lit(0.0), lambda a, c: a + F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0))
    )
    chi = (squares * sizes / n - n - (sizes - 1)) / F.sqrt(2.0 * (sizes - 1))

    classes = F.length(F.regexp_replace(value, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", "x"))
    # Chance that neighbours are of different classes: digits against letters, in mixed case also between the cases.
    change = F.when(sizes == 16, 0.469).when(sizes == 26, 0.0).when(sizes == 36, 0.401).otherwise(0.622)
    runs = F.when(change > 0, F.abs(classes - 1 - (n - 1) * change) / F.sqrt((n - 1) * change * (1 - change))).otherwise(0.0)

    def correlation(codes: Column) -> Column:
        mean = F.aggregate(codes, F.lit(0.0), lambda a, c: a + c) / n
        variance = F.aggregate(codes, F.lit(0.0), lambda a, c: a + (c - mean) * (c - mean))
        pairs = F.zip_with(codes, F.slice(codes, 2, 1 << 30), lambda a, b: F.coalesce((a - mean) * (b - mean), F.lit(0.0)))
        return F.abs(F.aggregate(pairs, F.lit(0.0), lambda a, c: a + c)) / F.greatest(variance, F.lit(1e-9)) * F.sqrt(n)

    serial = with_value(F.transform(chars, lambda c: F.ascii(c).cast("double")), correlation)
    worst = F.greatest(chi, runs, serial, F.lit(0.0))
    tail = 1 / (1 + F.exp(F.least(1.5976 * worst + 0.07056 * F.pow(worst, F.lit(3.0)), F.lit(500.0))))
    return F.least(6 * tail, F.lit(1.0))  # three tests, two sides


def random_strings(found: DataFrame) -> DataFrame:
    """``id, random``: spans of candidates that pass the tests and the false-discovery limit of their length."""
    runs = found.select("id", F.explode(match_spans(F.col("text"), "random", _CODE)).alias("s"))
    ordinary = F.col("s.value").rlike("^[A-Z]?[a-z]+$|^[A-Z]+$")
    scored = runs.select(
        "id", "s", ordinary.alias("ordinary"), F.floor(F.log2(F.length("s.value")) * 2).alias("band"),
        F.floor(randomness(F.col("s.value")) * STEPS).alias("step"),
    )
    # At most bands x steps rows, whatever the corpus.
    counts = scored.groupBy("band", "step").agg(F.count_if("ordinary").alias("words"), F.count_if(~F.col("ordinary")).alias("codes"))
    above = Window.partitionBy("band").orderBy(F.desc("step"))
    share = F.sum("words").over(above) / F.greatest(F.sum("codes").over(above), F.lit(1))
    limits = counts.select("band", "step", share.alias("share")).where((F.col("share") <= FALSE_SHARE) & (F.col("step") > 0))
    limit = limits.groupBy("band").agg(F.min("step").alias("least"))
    passed = scored.where(~F.col("ordinary")).join(limit, "band").where("step >= least")
    return passed.groupBy("id").agg(F.collect_set("s").alias("random"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in every text, and the text with all of them masked.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans, masked``
    for each row of ``docs`` (``doc_id, text``; other columns are ignored).
    ``spans`` lists ``kind:start:end``: known forms, then ``random`` strings that
    lie in none of them.  A null text is empty and has no spans, a null
    ``doc_id`` is kept, repeated rows get equal results, and an empty table gives
    an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = rows.select(F.xxhash64("doc_id", "text").alias("id"), "doc_id", "text", base_spans(F.col("text")).alias("base"))
    whole = found.join(random_strings(rows.select(F.xxhash64("doc_id", "text").alias("id"), "text")), "id", "left")
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    more = F.sort_array(F.filter(F.coalesce("random", F.array().cast(f"array<{SPAN}>")), apart))
    whole = whole.withColumn("all", F.concat("base", more))
    return whole.select(
        "doc_id",
        *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.col("all")).alias("spans"),
        masked(F.col("text"), F.col("all")).alias("masked"),
    )
