"""Rule-based quality filter for documents.

The measures of a text and the table of allowed ranges are compiled into one
projection of built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8

# Frequent function words by language code.
STOP_WORDS = {
    "en": "the be to of and that have with in is for it on as was are this by from or an at not",
    "fr": "le la les de des du un une et est que qui pour dans en pas sur au avec par",
    "de": "der die das und ist von zu den mit für ein eine nicht sich auf dem im auch",
    "es": "el los las y se con una por para como del su al lo es",
}

# Measure, least and greatest value that a kept document may have.
THRESHOLDS: list[tuple[str, float | None, float | None]] = [
    ("word_length", 2.0, 15.0),  # characters per word
    ("symbols_per_word", None, 0.1),
    ("letter_words", 0.6, None),  # share of words with a letter
    ("stop_word_share", 0.05, None),  # where the language has a list
    ("duplicate_lines", None, 0.3),  # share of lines with a word
    ("ellipsis_lines", None, 0.3),
    ("bullet_lines", None, 0.9),
]


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column) -> Column:
    """How many words lie in runs of eight words that occur twice or more in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*(h[i + k] for k in range(WINDOW))))

    def covered(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(o: Column) -> Column:
            def same(x: Column, i: Column) -> Column:
                before = F.get(o, i - 1)["h"].eqNullSafe(x["h"])
                return before | F.get(o, i + 1)["h"].eqNullSafe(x["h"])

            starts = F.sort_array(F.transform(F.filter(o, same), lambda x: x["i"]))
            nothing = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
            return F.aggregate(
                starts,
                nothing,
                lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
                lambda a: a["n"],
            )

        return with_value(ordered, repeated)

    found = with_value(
        with_value(hashes, windows), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)
    )
    return F.when(F.size(words) > WINDOW, found).otherwise(0)


def _has_stop_words(docs: DataFrame) -> Column:
    """Whether the language of a text has a list: by its ``lang``, and where that is missing, by whether half of it is Latin letters."""
    latin = 2 * F.length(F.regexp_replace("text", "[^A-Za-z]", "")) >= F.length(F.regexp_replace("text", "[\\x20\\x09-\\x0D]", ""))
    if "lang" not in docs.columns:
        return latin
    code = F.lower(F.substring(F.col("row.lang").cast("string"), 1, 2))
    return F.when(code != "", code.isin(*STOP_WORDS)).otherwise(latin)


def measured(docs: DataFrame, thresholds: list = THRESHOLDS) -> DataFrame:
    """``row`` (the whole input row), the counts behind the rules, ``base_failed`` and ``kept`` for every document.

    The share of stop words counts only in languages that have a list; see
    ``lang`` in :func:`_has_stop_words`.  A null text has no words and fails.  Nulls elsewhere, repeated rows and
    further columns stay as they are inside ``row``; an empty table gives an
    empty result.
    """
    words = F.array_remove(F.split("text", "[\\x20\\x09-\\x0D]+"), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    stop_words = sorted({word for words in STOP_WORDS.values() for word in words.split()})
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    counted = rows.select("row", "text", words.alias("words"), lines.alias("lines")).select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.rlike("\\p{L}"))).alias("n_letter_words"),
        F.when(_has_stop_words(docs), F.size(F.filter("words", lambda w: F.lower(w).isin(*stop_words)))).alias("n_stop_words"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("lines", lambda x: x.rlike("(\\.\\.\\.|…)\\s*$"))).alias("n_ellipsis"),
        F.size(F.filter("lines", lambda x: x.rlike("^\\s*[-*•]"))).alias("n_bullet"),
    )
    per_word, per_line = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    measures = {
        "word_length": F.col("word_chars") / per_word,
        "symbols_per_word": F.col("n_symbols") / per_word,
        "letter_words": F.col("n_letter_words") / per_word,
        "stop_word_share": F.col("n_stop_words") / per_word,  # null: no list
        "duplicate_lines": F.col("n_dup_lines") / per_line,
        "ellipsis_lines": F.col("n_ellipsis") / per_line,
        "bullet_lines": F.col("n_bullet") / per_line,
    }
    passed = [F.coalesce(measures[name] >= low, F.lit(True)) for name, low, _ in thresholds if low is not None]
    passed += [measures[name] <= high for name, _, high in thresholds if high is not None]
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.select(
        "row",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        base_failed.alias("base_failed"),
        (~base_failed & reduce(Column.__and__, passed, F.lit(True))).alias("kept"),
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """The counts and the verdict of every document, by ``doc_id``."""
    found = measured(docs)
    return found.select("row.doc_id", *[c for c in found.columns if c != "row"])


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that pass the rules."""
    # A generator rather than a filter: filters are pushed below the projection, which would work out every measure again.
    return measured(docs).select(F.explode(F.when(F.col("kept"), F.array("row"))).alias("row")).select("row.*")
