"""Find benchmark items inside training documents.

An item counts as leaked when a document holds at least ``containment`` of its
five-word shingles.  Each item is represented by its smallest shingle hashes, as
many as its size asks for: a document that lacks all ``floor((1 - c) n) + 1`` of
them cannot hold a share ``c`` of the item's ``n`` shingles, however long the
document is.  Every document that holds one is compared with the whole item.
"""

from __future__ import annotations

import pickle
import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patfrac.llm.shingles import WordHashes, mixed, shingles

WORDS = 5
FILTER_BITS = 20
# Punctuation separates words and case does not matter, so that reformatted items are still found.
_PLAIN = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(), (string.ascii_lowercase + " " * len(string.punctuation)).encode()
)


class ItemIndex:
    """Sketches and whole shingle sets of a block of items, in size bands of shingle length."""

    def __init__(self, items: list[tuple[int, str]], containment: float) -> None:
        self.containment = containment
        self.hashes = WordHashes()
        self.items: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
        for item_id, text in items:
            words = self.words(text)
            if len(words):
                self.items[min(WORDS, len(words))].append((item_id, np.unique(shingles(words, WORDS))))
        self.bands = []
        for length, sets in self.items.items():
            sketch = [s[np.argsort(mixed(s))][: int((1 - containment) * len(s) + 1e-9) + 1] for _, s in sets]
            keys, owner = np.concatenate(sketch), np.repeat(np.arange(len(sets)), list(map(len, sketch)))
            order = np.argsort(keys, kind="stable")
            present = np.zeros(1 << FILTER_BITS, bool)
            present[keys & np.uint64(len(present) - 1)] = True
            self.bands.append((length, present, keys[order], owner[order]))

    def words(self, text: str) -> np.ndarray:
        return self.hashes.of(text.encode().translate(_PLAIN).split())

    def search(self, text: str) -> Iterator[tuple[int, int, int]]:
        """``(item id, shingles found, shingles of the item)`` of every item that the text holds."""
        words = self.words(text)
        for length, present, keys, owner in self.bands:
            if len(words) < length:
                continue
            found = shingles(words, length)
            hits = found[present[found & np.uint64(len(present) - 1)]]
            if not len(hits):
                continue
            start, end = np.searchsorted(keys, hits, "left"), np.searchsorted(keys, hits, "right")
            candidates = {o for a, b in set(zip(start.tolist(), end.tolist())) for o in owner[a:b].tolist()}
            for item_id, item in (self.items[length][o] for o in sorted(candidates)):
                n = int(np.isin(item, found).sum())
                if n >= self.containment * len(item) - 1e-9:
                    yield item_id, n, len(item)


def _blocks(benchmark: DataFrame, containment: float, block_chars: int) -> Iterator:
    """Broadcast the items in blocks of bounded size; each block is searched for in all documents."""
    context, block, size = benchmark.sparkSession.sparkContext, [], 0
    for row in benchmark.selectExpr("cast(item_id as long) item_id", "text").where("text is not null").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= block_chars:
            yield context.broadcast(pickle.dumps(ItemIndex(block, containment)))
            block, size = [], 0
    yield context.broadcast(pickle.dumps(ItemIndex(block, containment)))


def find_items(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8, block_chars: int = 32 << 20) -> DataFrame:
    """One row per document and item that it holds: ``doc_id, item_id, n_found, n_item, containment``.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other
    columns are ignored.  Null and empty texts hold nothing and are found
    nowhere, null ids are kept, repeated documents or items give repeated rows,
    and an empty table on either side gives an empty result.  Items of fewer than
    five words are found as one run of words.
    """

    def searcher(shared):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = pickle.loads(shared.value)
            for batch in batches:
                rows = [
                    (doc_id, *hit, hit[1] / hit[2])
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for hit in index.search(text or "")
                ]
                types = [pa.int64()] * 4 + [pa.float64()]
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "n_found", "n_item", "containment"]
                )

        return search

    schema = "doc_id long, item_id long, n_found long, n_item long, containment double"
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    found = None
    for shared in _blocks(benchmark, containment, block_chars):
        part = rows.mapInArrow(searcher(shared), schema)
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8, block_chars: int = 32 << 20) -> DataFrame:
    """The rows of ``docs``, all columns, without documents that hold a benchmark item; rules as in :func:`find_items`."""
    place = docs.columns.index("text")

    def keeper(shared):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = pickle.loads(shared.value)
            for batch in batches:
                clean = [next(index.search(text.as_py() or ""), None) is None for text in batch.column(place)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return keep

    kept = docs
    for shared in _blocks(benchmark, containment, block_chars):
        kept = kept.mapInArrow(keeper(shared), docs.schema)
    return kept
