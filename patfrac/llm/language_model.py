"""Score documents with an interpolated bigram model of the corpus.

The probability of a token mixes its relative frequency after the previous token
with its overall frequency.  The weight of the two depends on how often the
previous token was seen (its frequency bucket) and is learned by expectation
maximisation on held-out documents, whose counts the model does not include.

Counts stay distributed.  Documents are dealt into blocks; each block asks for
the counts of the n-grams it holds, every n-gram once, and gets back the sums
over all blocks.  A word in every document costs one entry per block, so
frequent words cannot overload a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patfrac.llm.shingles import WordHashes, mixed
from patfrac.session import new_run_dir

END = b"\n"  # no word contains white space
PSEUDO_COUNT = 0.1
HELD_OUT_SHARE = 10  # one document in ten is held out
RATIO_STEPS = 20  # cells per factor of ten of the ratio bigram : unigram estimate
NO_RATIO = -(1 << 20)


def pack(values: np.ndarray) -> bytes:
    """Compress non-decreasing integers: differences, stored byte position by byte position."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpack(data: bytes, kind: type = np.uint64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).reshape(-1).view(kind), dtype=kind)


def pack_counts(counts: np.ndarray) -> bytes:
    return zstandard.compress(counts.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_counts(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(np.uint64).astype(np.int64)


class Block:
    """The tokens of a block of documents as places in sorted lists of its distinct words and bigrams."""

    def __init__(self, texts: pa.ChunkedArray) -> None:
        hashes, parts, sizes = WordHashes(), [], []
        end = np.array([hashes[END]], np.uint64)
        for text in texts:
            # Only A-Z change case, and splitting is at ASCII white space, as bytes have it.
            words = hashes.of((text.as_py() or "").encode().lower().split())
            parts += [words, end]
            sizes.append(len(words) + 1)
        tokens = np.concatenate(parts)
        self.sizes = np.array(sizes)
        self.document = np.repeat(np.arange(len(sizes)), self.sizes)
        # A text follows on the end of another one: the end token is the context of first words.
        before = np.roll(tokens, 1)
        self.words, self.word = np.unique(tokens, return_inverse=True)
        # 48 bits keep the bigrams apart well enough for the estimates; words have all 64.
        bigrams = mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens) >> np.uint64(16)
        self.bigrams, self.bigram = np.unique(bigrams, return_inverse=True)
        self.context = np.roll(self.word, 1)

    def requests(self, block: int, parts: int, training: bool) -> Iterator[dict]:
        """The n-grams in key ranges, with this block's own training counts."""
        for order, keys, places, bits in ((1, self.words, self.word, 64), (2, self.bigrams, self.bigram, 48)):
            counts = np.bincount(places, minlength=len(keys)) * training
            edges = [0, *np.searchsorted(keys, [(p << bits) // parts for p in range(1, parts)]).tolist(), len(keys)]
            for part, (a, b) in enumerate(zip(edges, edges[1:])):
                if b > a:
                    yield {"part": order * parts + part, "block": block, "keys": pack(keys[a:b]), "counts": pack_counts(counts[a:b])}


REQUEST = "part int, block int, keys binary, counts binary"
ANSWER = "part int, block int, totals binary, tokens long, types long"


def _sum_counts(requests: pa.Table) -> pa.Table:
    """Total count of every n-gram that a block asked for; tokens and types of the part stand in its first row."""
    part, blocks = requests["part"][0].as_py(), requests["block"].to_pylist()
    keys = [unpack(k) for k in requests["keys"].to_pylist()]
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([unpack_counts(c) for c in requests["counts"].to_pylist()])
    totals = np.bincount(places, weights=counts, minlength=len(distinct)).astype(np.int64)
    answers = np.split(totals[places], np.cumsum(list(map(len, keys)))[:-1])
    first = [1] + [0] * (len(blocks) - 1)
    return pa.table(
        {
            "part": pa.array([part] * len(blocks), pa.int32()),
            "block": pa.array(blocks, pa.int32()),
            "totals": pa.array(list(map(pack_counts, answers)), pa.binary()),
            "tokens": pa.array([int(totals.sum()) * f for f in first], pa.int64()),
            "types": pa.array([int((totals > 0).sum()) * f for f in first], pa.int64()),
        }
    )


class Estimates:
    """Estimates for every token of a block, from the block and the answers to its requests."""

    def __init__(self, block: Block, answers: pa.Table, parts: int, tokens: int, types: int) -> None:
        order = np.argsort(answers["part"].to_numpy())
        parted = [(answers["part"][i].as_py(), unpack_counts(answers["totals"][i].as_py())) for i in order.tolist()]
        words = np.concatenate([c for p, c in parted if p < 2 * parts])
        bigrams = np.concatenate([c for p, c in parted if p >= 2 * parts])
        self.count = words[block.word]
        self.unigram = (self.count + PSEUDO_COUNT) / (tokens + PSEUDO_COUNT * (types + 1))
        seen = words[block.context]
        self.bucket = np.log2(seen + 1).astype(np.int64)  # 0: the context is unknown
        self.bigram = bigrams[block.bigram] / np.maximum(seen, 1)


def learn_weights(cells: list[tuple[int, int, int]], rounds: int = 200) -> np.ndarray:
    """Weight of the bigram estimate per frequency bucket, by expectation maximisation.

    ``cells`` are ``(bucket, step of the ratio bigram : unigram estimate, held-out tokens)``.
    """
    weights = np.zeros(64)
    for bucket in {b for b, _, _ in cells if b > 0}:
        steps, n = np.array([(s, c) for b, s, c in cells if b == bucket], float).T
        ratio = np.where(steps == NO_RATIO, 0.0, 10.0 ** (np.maximum(steps, -300) / RATIO_STEPS))
        weight = 0.5
        for _ in range(rounds):
            weight = float((n * weight * ratio / (weight * ratio + 1 - weight)).sum() / n.sum())
            weight = min(weight, 1 - 1e-6)  # unseen bigrams must stay possible
        weights[bucket] = weight
    return weights


def score_documents(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Log10 probability of every text under the corpus model, and under the plain word frequencies.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score`` for each row of ``docs`` (``doc_id, text``; other columns are
    ignored).  Tokens are the words, A-Z in lower case, and one end per text.  A
    tenth of the documents, by a checksum of ``doc_id``, is held out: it gives
    no counts, only mixture weights.  A null text is an empty one (its only
    token is the end), a null ``doc_id`` counts as training data, repeated rows
    count each, an empty table gives an empty result, and without training
    documents all tokens are unknown.

    ``blocks`` should grow with the data: a block's tokens are held in memory by
    one task.  By default it is the number of shuffle partitions.
    """
    spark = docs.sparkSession
    parts = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    held_parts = math.ceil(parts / HELD_OUT_SHARE)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_SHARE == 0, F.lit(False))
    deal = F.xxhash64("doc_id", "text")
    rows = docs.select(F.col("doc_id").cast("long"), "text").select(
        "doc_id",
        "text",
        F.when(held_out, parts + F.pmod(deal, F.lit(held_parts))).otherwise(F.pmod(deal, F.lit(parts))).cast("int").alias("block"),
    )

    def ask(block: pa.Table) -> pa.Table:
        number = block["block"][0].as_py()
        found = list(Block(block["text"]).requests(number, parts, number < parts))
        types = {"part": pa.int32(), "block": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}
        return pa.Table.from_pylist(found, pa.schema(types))

    path = new_run_dir(spark, "language_model")
    requests = rows.groupBy("block").applyInArrow(ask, REQUEST)
    requests.groupBy("part").applyInArrow(_sum_counts, ANSWER).write.parquet(path)
    answers = spark.read.parquet(path)
    totals = answers.where(F.col("part") < 2 * parts).agg(F.sum("tokens"), F.sum("types")).first()
    tokens, types = totals[0] or 0, totals[1] or 0

    def held_out_cells(texts: pa.Table, counts: pa.Table) -> pa.Table:
        e = Estimates(Block(texts["text"]), counts, parts, tokens, types)
        with np.errstate(divide="ignore"):
            steps = np.round(np.log10(e.bigram / e.unigram) * RATIO_STEPS)
        steps = np.where(e.bigram > 0, steps, NO_RATIO).astype(np.int64)
        cells, n = np.unique(np.stack([e.bucket, steps]), axis=1, return_counts=True)
        return pa.table({"bucket": cells[0], "step": cells[1], "n": n.astype(np.int64)})

    held = rows.where(F.col("block") >= parts).groupBy("block").cogroup(answers.where(F.col("block") >= parts).groupBy("block"))
    cells = held.applyInArrow(held_out_cells, "bucket long, step long, n long").groupBy("bucket", "step").agg(F.sum("n"))
    weights = learn_weights([tuple(c) for c in cells.collect()])  # at most buckets x ratio steps, whatever the corpus

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        block = Block(texts["text"])
        e = Estimates(block, counts, parts, tokens, types)
        weight = weights[e.bucket]
        mixture = weight * e.bigram + (1 - weight) * e.unigram
        total = lambda values: np.bincount(block.document, weights=values, minlength=len(block.sizes))
        n = len(block.sizes)
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "held_out": pa.array([texts["block"][0].as_py() >= parts] * n, pa.bool_()),
                "n_tokens": pa.array(block.sizes, pa.int64()),
                "n_known": pa.array(total(e.count > 0).astype(np.int64), pa.int64()),
                "train_tokens": pa.array([tokens] * n, pa.int64()),
                "base_score": total(np.log10(e.unigram)),
                "score": total(np.log10(mixture)),
            }
        )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
