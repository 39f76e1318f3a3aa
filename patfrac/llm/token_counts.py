"""Token counts of documents, for length statistics and for packing training sequences.

Texts are cut at boundaries that no token crosses, the pieces are gathered into
batches of about equal bytes, and each batch asks the tokenizer only for pieces
it has not met before.  Only lengths leave the Python workers.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patfrac.llm.memo import Memo

# White space as byte-level tokenizers split it.  A word takes along the blank before it; a longer
# run of white space gives its last blank to the word that follows.
_SPACE = " \\t-\\r\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_SAFE_CUT = re.compile(f"(?<=[^{_SPACE}]) (?=[^{_SPACE}])")

PIECES_KEPT = 500_000


class PieceCounter:
    """Counts tokens of texts through a tokenizer with byte-level pre-tokenisation."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = Memo(self._encoded, PIECES_KEPT)

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def lengths(self, parts: list[str]) -> list[int]:
        """Token count of each part; parts must start and end at safe boundaries."""
        pieces = [None if any(s in part for s in self.special) else _PIECE.findall(part) for part in parts]
        self.known.learn(set().union(*(p for p in pieces if p)))
        # A special string also ends the white space before it, so such parts are encoded as they are.
        return [
            self._encoded([part])[0] if found is None else sum(map(self.known.__getitem__, found))
            for part, found in zip(parts, pieces, strict=True)
        ]


def safe_parts(text: str, size: int) -> Iterator[str]:
    """Cut a text into parts of at least ``size`` characters, each cut before a single blank between words."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def balanced_parts(texts: Iterable[str | None], part_chars: int, batch_chars: int) -> Iterator[tuple[list[int], list[str]]]:
    """Gather the parts of the texts, with their row numbers, into batches of about ``batch_chars`` characters."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        for part in safe_parts(text or "", part_chars):
            rows.append(row)
            parts.append(part)
            size += len(part)
            if size >= batch_chars:
                yield rows, parts
                rows, parts, size = [], [], 0
    if parts:
        yield rows, parts


@functools.lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> PieceCounter:
    return PieceCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_file: str, part_chars: int = 1 << 20, batch_chars: int = 1 << 21) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs`` (``doc_id, text``; other columns are ignored).

    ``tokenizer_file`` is a byte-level tokenizer in JSON form; no begin, end or
    added special tokens are counted, special strings inside a text are what the
    tokenizer makes of them.  A null text counts as empty (0 bytes, 0 tokens), a
    null ``doc_id`` is kept, repeated rows are counted each, an empty table
    gives an empty result.  Texts over ``part_chars`` characters are encoded in parts.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int64)
            for rows, parts in balanced_parts(batch.column(2).to_pylist(), part_chars, batch_chars):
                np.add.at(counts, rows, counter.lengths(parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text"
    )
    return rows.mapInArrow(lengths, "doc_id long, n_bytes long, n_tokens long")
