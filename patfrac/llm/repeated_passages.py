"""Remove passages of 100 bytes or more that occur earlier in the corpus.

Every 100-byte window has an anchor: the run of ``GRAM`` bytes in it with the
smallest hash.  Equal windows have equal anchors, so a passage needs to be
compared only with passages around the same anchor.  The windows that share an
anchor occurrence form one passage.  Later copies of a whole passage are repeats
throughout; passages that share an anchor but differ are dealt into shards,
whose suffix arrays show which windows are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patfrac.llm.shingles import mixed
from patfrac.llm.suffix_array import common_prefixes, suffix_array
from patfrac.session import new_run_dir

LENGTH = 100
GRAM = 24
SIDE = (LENGTH - GRAM) // 2  # a window reaches at least this far beyond one side of its anchor
_PLACE_BITS = np.uint64(20)
_SLICE = 1 << 19


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` = 16 + 8 bytes from each position."""
    value, factor, eight = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, None
    for width in (1, 2, 4, 8):
        if width == 8:
            eight = value
        value = value[:-width] * np.uint64(factor) + value[width:]
        factor = factor * factor % (1 << 64)
    return mixed(value[:-8] * np.uint64(0xD1342543DE82EF95) + eight[16:])


def passages(data: bytes) -> list[tuple[int, int, int, int]]:
    """``(anchor hash, anchor place, start, length)`` of the passages that together hold all windows."""
    found = []
    for offset in range(0, len(data) - LENGTH + 1, _SLICE):
        part = np.frombuffer(data, np.uint8)[offset : offset + _SLICE + LENGTH - 1]
        grams = _gram_hashes(part)
        least = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        for width in (1, 2, 4, 8, 16, 32):
            least = np.minimum(least[:-width], least[width:])
        rest = LENGTH - GRAM + 1 - 64
        least = np.minimum(least[:-rest], least[rest:])
        anchor = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
        start = np.flatnonzero(np.diff(anchor, prepend=-1))
        lengths = np.diff(start, append=len(anchor)) + LENGTH - 1
        hashes = grams[anchor[start]].view(np.int64)
        found += zip(hashes.tolist(), (anchor[start] + offset).tolist(), (start + offset).tolist(), lengths.tolist())
    return found


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["anchor", "content", "id", "place", "start", "length"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
    for whole in batches:
        for first in range(0, whole.num_rows, 500):
            batch = whole.slice(first, 500)
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = (text or "").encode()
                view = memoryview(data)
                rows += [
                    (anchor, xxhash.xxh3_64_intdigest(view[start : start + length]) - (1 << 63), key, place, start, length)
                    for anchor, place, start, length in passages(data)
                ]
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of passages, once for each side of the anchor on which an equal window may reach out."""
    for batch in batches:
        out = []
        for key, text, wanted in zip(*(batch.column(i).to_pylist() for i in range(3))):
            data = text.encode()
            for p in wanted:
                place, start, end = p["place"], p["start"], p["start"] + p["length"]
                for side, a, b in ((0, place - SIDE, place + GRAM), (1, place, place + GRAM + SIDE)):
                    if start <= a and b <= end:
                        out.append((xxhash.xxh3_64_intdigest(data[a:b], seed=side) - (1 << 63), key, start, data[start:end]))
        columns = list(zip(*out)) or [[]] * 4
        types = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["context", "id", "start", "passage"])


def _repeated_windows(shard: pa.Table) -> pa.Table:
    """Spans of the windows in a shard that also start earlier."""
    keys, starts = shard["id"].to_numpy(), shard["start"].to_numpy().astype(np.int64)
    parts = shard["passage"].to_pylist()
    text = np.append(np.frombuffer(b"\0".join(parts), np.uint8).astype(np.uint16) + np.uint16(2), np.uint16(0))
    lengths = np.array(list(map(len, parts)))
    offsets = np.cumsum(lengths + 1) - lengths - 1
    text[offsets[1:] - 1] = 1
    order = suffix_array(text)
    shared = common_prefixes(text, order, LENGTH)[order]
    part = np.searchsorted(offsets, order, "right") - 1
    within = order - offsets[part]
    run = np.cumsum(shared < LENGTH)  # suffixes of one run begin with the same window
    window = within + LENGTH <= lengths[part]
    run, part, begin = run[window], part[window], (starts[part] + within)[window]
    by_place = np.lexsort((begin, keys[part], run))
    run, part, begin = run[by_place], part[by_place], begin[by_place]
    first = np.diff(run, prepend=-1) != 0
    earliest = np.maximum.accumulate(np.where(first, np.arange(len(run)), 0))
    later = (keys[part] != keys[part][earliest]) | (begin != begin[earliest])
    key, begin = keys[part][later], begin[later]
    order = np.lexsort((begin, key))
    key, begin = key[order], begin[order]
    new = np.flatnonzero((np.diff(key, prepend=0) != 0) | (np.diff(begin, prepend=-2) > 1) | (np.arange(len(key)) == 0))
    last = np.append(new[1:], len(key)) - 1 if len(key) else new
    return pa.table({"id": key[new], "start": begin[new].astype(np.int32), "end": (begin[last] + LENGTH).astype(np.int32)})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(batch.column(i).to_pylist() for i in range(3))):
            data = (text or "").encode()
            removed, kept, n_spans, end = 0, [], 0, -1
            for span in sorted((s["start"], s["end"]) for s in spans or []):
                if span[0] > end:
                    kept.append(data[max(end, 0) : span[0]])
                    n_spans += 1
                    end = span[0]
                if span[1] > end:
                    removed += span[1] - end
                    end = span[1]
            kept.append(data[max(end, 0) :])
            rest = b"".join(kept)
            rows.append((doc_id, len(data), removed, n_spans, hashlib.sha256(rest).hexdigest(), rest))
        types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, types)], names)


def remove_repeats(docs: DataFrame, shards: int | None = None) -> DataFrame:
    """Every document without the bytes of 100-byte strings that also start earlier.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for each
    row of ``docs`` (``doc_id, text``; other columns are ignored).  Earlier means
    in a document with a smaller ``doc_id``, or before in the same one.  ``kept``
    is binary, as a cut may run through a character.  Null texts are empty and
    short ones keep everything.  Rows with the same ``doc_id`` must have the same
    text and keep or lose the same bytes; a hash of the text stands in for a null
    ``doc_id``.  An empty table gives an empty result.
    """
    shards = shards or 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    identity = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    rows = docs.select(identity.alias("id"), F.col("doc_id").cast("long"), "text")
    found = rows.select("id", "text").mapInArrow(
        _survey, "anchor long, content long, id long, place int, start int, length int"
    )
    by_anchor = Window.partitionBy("anchor")
    ordered = by_anchor.orderBy("content", "id", "start")
    compared = found.select(
        "*",
        F.lag(F.struct("content", "id", "start")).over(ordered).alias("before"),
        (F.min("content").over(by_anchor) != F.max("content").over(by_anchor)).alias("differ"),
    )
    copy = F.coalesce(F.col("before.content") == F.col("content"), F.lit(False))
    moved = (F.col("before.id") != F.col("id")) | (F.col("before.start") != F.col("start"))
    marked = compared.where(copy | F.col("differ")).select("id", "place", "start", "length", copy.alias("copy"), moved.alias("moved"))
    # One row per document that needs a look: spans of later copies, and first passages to compare.
    passage = F.struct("place", "start", "length")
    per_document = marked.groupBy("id").agg(
        F.collect_list(F.when(F.col("copy") & F.col("moved"), F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("copies"),
        F.collect_list(F.when(~F.col("copy"), passage)).alias("wanted"),
    )
    path = new_run_dir(docs.sparkSession, "repeated_passages")
    per_document.write.parquet(path)  # read twice below
    per_document = docs.sparkSession.read.parquet(path)
    cut = rows.join(per_document.where(F.size("wanted") > 0), "id").select("id", "text", "wanted")
    sides = cut.mapInArrow(_cut_out, "context long, id long, start int, passage binary")
    met = sides.withColumn("n", F.count("*").over(Window.partitionBy("context"))).where("n > 1")
    dealt = met.groupBy(F.pmod("context", F.lit(shards)))
    windows = dealt.applyInArrow(_repeated_windows, "id long, start int, end int")
    spans = windows.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("windows"))
    removed = rows.join(per_document.select("id", "copies"), "id", "left").join(spans, "id", "left")
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    both = F.concat(F.coalesce("copies", nothing), F.coalesce("windows", nothing))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return removed.select("doc_id", "text", both.alias("spans")).mapInArrow(_remove, schema)
