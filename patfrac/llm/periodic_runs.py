"""Find stretches of a text that repeat the same words over and over, and collapse them.

A run with period ``q`` agrees with itself ``q`` words on, over a stretch that is
too long to miss a grid whose width grows with ``q``.  So each period is tried on
its own grid, n/1 + n/2 + n/3 ... places in all, and a place that agrees is
extended both ways.  A screen of a few words settles nearly all places; only
documents that pass it get the tables behind longer answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patfrac.llm.common_extensions import CommonExtensions

MIN_WORDS = 24
MIN_REPEATS = 3
GROUP_WORDS = 400_000  # documents searched together
PAIRS = 1_000_000
_SCREEN = 8  # a run agrees with itself over at least 16 words, so over 8 on one side of any place in it
_PIECE = 1 << 20
_SPACE = regex.compile(rb"[\x20\x09-\x0D]")


class _Vocabulary(dict):
    """Numbers words in the order they are met."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def numbers(self, text: bytes) -> np.ndarray:
        """The words of a text as numbers; a long text is split piece by piece."""
        parts, at = [np.empty(0, np.int64)], 0
        while at < len(text):
            gap = _SPACE.search(text, at + _PIECE)
            end = gap.start() if gap else len(text)
            words = text[at:end].split()
            parts.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
            at = end
        return np.concatenate(parts)


def _width(period: int | np.ndarray) -> int | np.ndarray:
    """Shortest stretch over which a run agrees with itself one period on."""
    return np.maximum(MIN_WORDS, MIN_REPEATS * period) - period


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, with a number of its own before and after each, and where each starts."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    mark = max((int(t.max(initial=0)) for t in texts), default=0) + 1
    parts = [np.array([mark])]
    for k, text in enumerate(texts):
        parts += [text, np.array([mark + 1 + k])]
    return np.concatenate(parts), np.concatenate([[1], ends[:-1] + 1])


def _grid(words: np.ndarray, starts: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of all grids where a text agrees with itself one period on, in blocks."""

    def block() -> tuple[np.ndarray, np.ndarray]:
        place, period = np.concatenate(places), np.repeat(periods, [len(p) for p in places])
        inside = np.searchsorted(starts, place, "right") == np.searchsorted(starts, place + period, "right")
        return place[inside], period[inside]

    places, periods, held = [], [], 0
    for period in range(1, longest // MIN_REPEATS + 1):
        width = int(_width(period))
        same = np.flatnonzero(words[:-period:width] == words[period::width])
        if len(same):
            places.append(same * width)
            periods.append(period)
            held += len(same)
        if held > PAIRS:
            yield block()
            places, periods, held = [], [], 0
    if held:
        yield block()


def _promising(words: np.ndarray, place: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Places with enough agreeing words on one side."""
    found = []
    for side in (range(1, _SCREEN), range(-1, -_SCREEN - 1, -1)):
        left, ahead = place, period
        for step in side:
            first = left + step
            inside = (first >= 0) & (first + ahead < len(words))
            same = inside & (words[first * inside] == words[(first + ahead) * inside])
            left, ahead = left[same], ahead[same]
        found.append(left)
    return np.concatenate(found)


def runs_of_texts(texts: list[np.ndarray]) -> list[np.ndarray]:
    """``start, length, period`` of all runs of each text, by start, then period; words are numbers."""
    nothing = [np.empty((0, 3), np.int64)] * len(texts)
    longest = max(map(len, texts), default=0)
    if longest < MIN_WORDS:
        return nothing
    words, starts = _joined(texts)
    hits = [np.unique(np.searchsorted(starts, _promising(words, *block), "right")) for block in _grid(words, starts, longest)]
    chosen = np.unique(np.concatenate([[], *hits]).astype(np.int64)) - 1
    if not len(chosen):
        return nothing

    words, starts = _joined([texts[k] for k in chosen])
    ahead, back = CommonExtensions(words), CommonExtensions(words[::-1])
    found = [np.empty((0, 3), np.int64)]
    for place, period in _grid(words, starts, max(len(texts[k]) for k in chosen)):
        before = back.at(len(words) - place, len(words) - place - period)
        length = before + ahead.at(place, place + period)
        run = length >= _width(period)
        found.append(np.unique(np.stack([place - before, length + period, period], axis=1)[run], axis=0))
    # A run also agrees with itself several periods on; its smallest period stands first.
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = np.searchsorted(starts, runs[:, 0], "right") - 1
    runs[:, 0] -= starts[owner]
    cuts = np.searchsorted(owner, np.arange(len(chosen) + 1))
    result = nothing
    for k, text in enumerate(chosen):
        result[text] = runs[cuts[k] : cuts[k + 1]]
    return result


def _kept(length: int, runs: np.ndarray) -> np.ndarray:
    """Words that stay when only the first period of each run is kept."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def _groups(texts: pa.Array) -> Iterator[tuple[list[int], list[np.ndarray], list[bytes]]]:
    """Rows of similar length together, their texts as numbers and what the numbers stand for."""
    sizes = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in texts])
    rows, numbers, vocabulary, held = [], [], _Vocabulary(), 0
    for row in np.argsort(sizes, kind="stable").tolist():
        rows.append(row)
        numbers.append(vocabulary.numbers(texts[row].as_py() or b""))
        held += len(numbers[-1])
        if held > GROUP_WORDS:
            yield rows, numbers, list(vocabulary)
            rows, numbers, vocabulary, held = [], [], _Vocabulary(), 0
    yield rows, numbers, list(vocabulary)


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts, words in _groups(batch.column(1)):
            runs = runs_of_texts(texts)
            collapsed = []
            for text, found in zip(texts, runs):
                left = text[_kept(len(text), found)] if len(found) else text
                collapsed.append(b" ".join(map(words.__getitem__, left.tolist())))
            flat = np.concatenate([np.empty((0, 3), np.int64), *runs])
            values = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(_RUN))
            offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            columns = [
                batch.column(0).take(pa.array(rows, pa.int64())),
                pa.array(list(map(len, texts)), pa.int64()),
                pa.ListArray.from_arrays(offsets, values),
                pa.array(collapsed, pa.binary()).cast(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for each row of ``docs`` (``doc_id, text``; other columns are ignored).

    Words are separated by ASCII white space and numbered from 0.  A run is a
    stretch of at least 24 words that repeats its first ``period`` words at least
    three times and cannot be extended; ``period`` is the smallest one.  ``runs``
    lists ``start, length, period`` by start, then period.  ``collapsed`` is the
    text's words joined by single blanks, without those that a run repeats.

    A null text is an empty one and has no runs.  Repeated rows and a null
    ``doc_id`` give rows of their own; an empty table gives an empty result.  A
    document is searched within one task, in memory proportional to its length.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    schema = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(_search, schema)
