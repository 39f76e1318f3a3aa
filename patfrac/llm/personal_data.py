"""Find and mask personal data, and words around it that give it away.

Addresses and numbers are found by pattern.  A word in the same document can
reveal a protected value even when the value is masked.  How much it does is
estimated from the documents that hold the word, the value or both: the pointwise
mutual information of word and value as a share of the value's own information.
A share of 1 means that the word occurs nowhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patfrac.llm.spans import SPAN, count_kind, masked, match_spans, written
from patfrac.session import new_run_dir

# A match can begin only where a run of its characters begins or where the last match ended.
_EMAIL = "(?:\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++"
_IP = "(?<![0-9])[0-9]++(?:\\.[0-9]+){3}"
_CARD = "[0-9](?:[\\x20-]?[0-9])++"
_PHONE = "\\+[0-9][\\x20().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_LETTER = "[\\p{L}\\p{N}]"

KINDS = ("email", "ip", "card", "phone")
REMOVE, GENERALISE = 0.95, 0.85  # share of a value's information that a word may give away
UNSEEN = 0.5  # documents taken to hold a word without the value beyond those counted, so that one meeting proves less than many


def _luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), value), F.lit(0), lambda a, d: a + d) % 10 == 0


def base_spans(text: Column) -> Column:
    """Spans of addresses and numbers by kind, then place; matches that fail a check are dropped."""
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    cards = F.filter(match_spans(text, "card", _CARD), lambda s: F.length(digits(s)).between(13, 19))
    kinds = [
        F.when(F.contains(text, F.lit("@")), match_spans(text, "email", _EMAIL)),
        F.filter(match_spans(text, "ip", _IP), lambda s: s["value"].rlike(f"^{_BYTE}(?:\\.{_BYTE}){{3}}$")),
        F.filter(cards, lambda s: _luhn(digits(s))),
        F.when(
            F.contains(text, F.lit("+")),
            F.filter(match_spans(text, "phone", _PHONE), lambda s: F.length(digits(s)).between(9, 15)),
        ),
    ]
    return F.concat(*(F.coalesce(k, F.array().cast(f"array<{SPAN}>")) for k in kinds))


def _written_words(text: Column) -> Column:
    """Different words of three characters or more, as they are written."""
    return F.filter(F.array_distinct(F.split(text, "[^\\p{L}\\p{N}]+")), lambda w: F.length(w) >= 3)


def _words(text: Column) -> Column:
    return F.array_distinct(F.transform(_written_words(text), F.lower))


def revealing_words(found: DataFrame) -> DataFrame:
    """``id, remove, generalise``: words that give away a protected value of the same document."""
    spark, path = found.sparkSession, new_run_dir(found.sparkSession, "personal_data")
    values = F.array_distinct(F.transform("base", lambda s: s["value"])).alias("values")
    holding = found.where(F.size("base") > 0).select("id", values, _words(F.col("text")).alias("words"))
    once = holding.groupBy("id").agg(F.first("values").alias("values"), F.first("words").alias("words"), F.count("*").alias("copies"))
    once.write.parquet(path)  # read for the values and for the words
    holding = spark.read.parquet(path)

    held = holding.select("id", "copies", F.explode("values").alias("value"))
    counts = held.groupBy("value").agg(F.sum("copies").alias("held")).crossJoin(found.agg(F.count("*").alias("total")))
    own = counts.select("value", "held", F.log2(F.col("total") / F.col("held")).alias("own"))
    # A word in more documents than this cannot give the value away, even if it stands in all that hold the value.
    most = F.col("held") * F.pow(F.lit(2.0), (1 - GENERALISE) * F.col("own"))
    known = held.join(own.select("value", "own", most.alias("most")), "value")

    frequency = found.select(F.explode(_words(F.col("text"))).alias("word")).groupBy(F.xxhash64("word").alias("term")).agg(F.count("*").alias("n"))
    widest = holding.join(known.groupBy("id").agg(F.max("most").alias("widest")), "id")
    words = widest.select("id", "widest", F.explode("words").alias("word")).withColumn("term", F.xxhash64("word"))
    rare = words.join(frequency, "term").where(F.col("n") <= F.col("widest")).select("id", "word", "term", "n")
    pairs = rare.join(known, "id").where(F.col("n") <= F.col("most"))

    together = pairs.groupBy("value", "term").agg(F.sum("copies").alias("both"), F.first("n").alias("n"), F.first("own").alias("own"))
    # Information left about the value once the word is known.
    left = F.log2((F.col("n") + UNSEEN) / F.col("both"))
    kind = F.when(left <= (1 - REMOVE) * F.col("own"), "remove").when(left <= (1 - GENERALISE) * F.col("own"), "generalise")
    judged = together.select("value", "term", kind.alias("kind")).where("kind is not null")
    hits = pairs.select("id", "value", "term", "word").join(judged, ["value", "term"])
    of_kind = lambda k: F.collect_set(F.when(F.col("kind") == k, F.col("word")))
    return hits.groupBy("id").agg(of_kind("remove").alias("remove"), of_kind("generalise").alias("generalise")).withColumn(
        "generalise", F.array_except("generalise", "remove")
    )


def _places(text: Column, kind: str) -> Column:
    """Spans of all places where the words in column ``kind`` stand, in any case."""
    forms = F.filter(_written_words(text), lambda w: F.array_contains(F.col(kind), F.lower(w)))
    pattern = F.concat(F.lit(f"(?<!{_LETTER})(?:"), F.array_join(forms, "|"), F.lit(f")(?!{_LETTER})"))
    spans = F.when(F.size(kind) > 0, match_spans(text, kind, F.when(F.size(forms) > 0, pattern)))
    return F.coalesce(spans, F.array().cast(f"array<{SPAN}>"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text, and the text with all of them masked.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans,
    masked`` for each row of ``docs`` (``doc_id, text``; other columns are
    ignored).  ``spans`` lists ``kind:start:end``: the four kinds, then words to
    ``remove`` or to ``generalise``.  A null text is empty and has no spans, a
    null ``doc_id`` is kept, repeated rows get equal results, and an empty table
    gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = rows.select(F.xxhash64("doc_id", "text").alias("id"), "doc_id", "text", base_spans(F.col("text")).alias("base"))
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    words = F.filter(F.concat(_places(F.col("text"), "remove"), _places(F.col("text"), "generalise")), apart)
    by_place = F.array_sort(words, lambda a, b: a["start"] - b["start"])
    whole = found.join(revealing_words(found), "id", "left").withColumn("all", F.concat("base", by_place))
    return whole.select(
        "doc_id",
        *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.col("all")).alias("spans"),
        masked(F.col("text"), F.col("all")).alias("masked"),
    )
