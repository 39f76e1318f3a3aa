"""The tree of all beginnings that conversations share.

Each conversation is a path of digests, one per beginning.  Tasks build the tree
of their own conversations over a minimal perfect hash, count and sum in flat
arrays, and send one row per node; rows of the same node are then added up.  So
the root, or a first turn that a third of all conversations share, costs one
row per task.

Sums over subtrees are split without splitting the tree by hand: a node belongs
to the smallest conversation that has it, and the path of that conversation
leads through all nodes above it.  Each task sums up, from the deepest level to
the root, what belongs to its own conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patfrac.llm.node_table import NodeTable
from patfrac.session import new_run_dir

WORD = "[^\\x20\\x09-\\x0D]+"
SHARD = 500_000  # rows whose tree a task holds at once
_ROOT = bytes(16)
_NODE = ["high", "low"]


def _batch(schema: str, *columns: np.ndarray | list) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def _column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return table[name].to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table[name].to_numpy()


def _digests(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack([_column(table, n) for n in _NODE], axis=1).view(np.uint64)


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of at least ``SHARD`` rows, the last one aside, that end where a conversation ends."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= SHARD:
            table = pa.Table.from_batches(held)
            conv = _column(table, "conv_id")
            cut = int(np.searchsorted(conv, conv[-1]))
            if cut:
                yield table.slice(0, cut)
            held, rows = table.slice(cut).to_batches(), len(table) - cut
    if rows:
        yield pa.Table.from_batches(held)


_PATH = "conv_id long, depth long, high long, low long, parent_high long, parent_low long, words long, last boolean"


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All beginnings of each conversation, from sorted turns; a turn without a digest only announces its conversation."""
    for table in _whole(batches):
        conv, marks, words = table["conv_id"].to_pylist(), table["mark"].to_pylist(), table["words"].to_pylist()
        rows, digest, depth = [], _ROOT, 0
        for k, mark in enumerate(marks):
            if k == 0 or conv[k] != conv[k - 1]:
                digest, depth = _ROOT, 0
                rows.append((conv[k], 0, _ROOT, _ROOT, 0))
            if mark is not None:
                before, digest, depth = digest, xxhash.xxh3_128_digest(digest + mark), depth + 1
                rows.append((conv[k], depth, digest, before, words[k]))
        ids, depths, nodes, parents, words = zip(*rows)
        halves = [np.frombuffer(b"".join(part), np.int64).reshape(-1, 2).T for part in (nodes, parents)]
        last = np.diff(np.array(ids), append=ids[-1] - 1) != 0
        yield _batch(_PATH, ids, depths, *halves[0], *halves[1], words, last)


_COUNTED = "high long, low long, parent_high long, parent_low long, depth long, words long, n_convs long, conv_id long, inner boolean"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node of a task's conversations, with their number and the smallest one."""
    for table in _whole(batches):
        digests, conv = _digests(table), _column(table, "conv_id")
        nodes = NodeTable(digests)
        slot, place = nodes.slots(digests), np.zeros(len(nodes), np.int64)
        place[slot] = np.arange(len(slot))
        smallest = np.full(len(nodes), np.iinfo(np.int64).max)
        np.minimum.at(smallest, slot, conv)
        inner = np.zeros(len(nodes), bool)
        inner[slot[~_column(table, "last")]] = True
        same = [_column(table, n)[place] for n in ("parent_high", "parent_low", "depth", "words")]
        yield _batch(_COUNTED, *nodes.digests.view(np.int64).T, *same, np.bincount(slot, minlength=len(nodes)), smallest, inner)


_SUMMED = "high long, low long, n_children long, n_leaves long, saved_tokens long"


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the subtrees of a task's conversations.

    Rows are beginnings, each followed by what its node adds where the node belongs to the conversation.
    """
    for table in _whole(batches):
        conv, own = _column(table, "conv_id"), _column(table, "own")
        number = np.cumsum(np.diff(conv, prepend=conv[0]) != 0)
        owner = np.bincount(number, own) > 0  # all other conversations only repeat paths of these
        path = np.flatnonzero(owner[number] & ~own)
        digests, depth = _digests(table)[path], _column(table, "depth")[path]
        nodes = NodeTable(digests)
        slot = nodes.slots(digests)
        parent, level = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64)
        below = np.flatnonzero(depth > 0)
        parent[slot[below]] = slot[below - 1]
        level[slot] = depth

        added = np.flatnonzero(own)
        at = slot[np.searchsorted(path, added - 1)]
        children, leaves, saved = np.zeros((3, len(nodes)), np.int64)
        leaves[at], saved[at] = _column(table, "leaf")[added], _column(table, "saved")[added]
        np.add.at(children, parent[at[level[at] > 0]], 1)
        by_level = np.argsort(level, kind="stable")
        starts = np.searchsorted(level[by_level], np.arange(level.max() + 2))
        for d in range(level.max(), 0, -1):
            here = by_level[starts[d] : starts[d + 1]]
            np.add.at(leaves, parent[here], leaves[here])
            np.add.at(saved, parent[here], saved[here])
        yield _batch(_SUMMED, *nodes.digests.view(np.int64).T, children, leaves, saved)


_LISTED = "high long, low long, first long, ids string"


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations that end at the same node, joined by commas, from sorted rows."""
    for batch in batches:
        digests, conv = _digests(batch), _column(batch, "conv_id")
        start = np.flatnonzero(np.any(np.diff(digests, axis=0, prepend=~digests[:1]) != 0, axis=1))
        text = list(map(str, conv.tolist()))
        ids = [",".join(text[a:b]) for a, b in zip(start, [*start[1:], len(text)])]
        yield _batch(_LISTED, *digests[start].view(np.int64).T, conv[start], ids)


_DIGESTED = "high long, low long, ends_sha256 string"


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's whole list, whose parts arrive in order; no list is held in memory."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for high, low, ids in zip(*(batch[n].to_pylist() for n in (*_NODE, "ids"))):
            if (high, low) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (high, low), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if done:
            yield _batch(_DIGESTED, *zip(*done))
    if node:
        yield _batch(_DIGESTED, *zip((*node, digest.hexdigest())))


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns stand in the order of ``turn``, null first; turns that tie on it stand in
    an order that depends only on their content.  A null role or text is an empty
    one.  Two conversations share a beginning of ``depth`` turns if these have the
    same roles and texts.  The root, of depth 0, is shared by all, also by those
    that only ``conversations`` (``conv_id``) names because they have no turns.

    Returns ``conv_id`` (the smallest one that has the beginning), ``depth``,
    ``parent_conv_id`` (that of the beginning one turn shorter), ``n_convs``,
    ``n_children``, ``n_leaves`` (beginnings under this one, itself included, that
    nothing continues), ``saved_tokens`` (words of last turns under this one that
    need no second reading, as they stand in a beginning already read) and
    ``ends_sha256`` (digest of the conversations that end here, in order, joined
    by commas).

    Rows without ``conv_id`` are left out, repeated rows are repeated turns, other
    columns are ignored, and an empty table gives an empty result.  The digests
    of one conversation must fit into a task's memory; its texts need not.
    """
    spark, run = turns.sparkSession, new_run_dir(turns.sparkSession, "conversation_trie")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    mark = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    marked = turns.select(F.col("conv_id").cast("long"), F.col("turn"), mark.alias("mark"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    if conversations is not None:
        marked = marked.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = marked.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "mark")
    paths = _written(ordered.mapInArrow(_paths, _PATH), f"{run}/paths")

    counted = paths.mapInArrow(_counted, _COUNTED).groupBy(*_NODE).agg(
        *[F.first(c).alias(c) for c in ("parent_high", "parent_low", "depth", "words")],
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("inner").alias("inner"),
    )
    nodes = _written(counted, f"{run}/nodes")

    adds = nodes.select(
        "conv_id", "depth", F.lit(True).alias("own"), (~F.col("inner")).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    )
    both = paths.select("conv_id", "depth", *_NODE, F.lit(False).alias("own")).unionByName(adds, allowMissingColumns=True)
    filled = both.fillna(0, [*_NODE, "leaf", "saved"])
    summed = filled.repartition("conv_id").sortWithinPartitions("conv_id", "depth", "own").mapInArrow(_summed, _SUMMED)

    # A list of any length is put together in parts, and only its digest is made in one place.
    ends = paths.where("last").select(*_NODE, "conv_id")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    listed = ends.repartitionByRange(parts, *_NODE, "conv_id").sortWithinPartitions(*_NODE, "conv_id").mapInArrow(_listed, _LISTED)
    digested = listed.repartition(*_NODE).sortWithinPartitions(*_NODE, "first").mapInArrow(_digested, _DIGESTED)

    rest = summed.unionByName(digested, allowMissingColumns=True).unionByName(nodes.drop("words", "inner"), allowMissingColumns=True)
    sums = [F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    same = [F.max(c).alias(c) for c in ("parent_high", "parent_low", "depth", "n_convs", "conv_id")]
    nothing = F.lit(hashlib.sha256().hexdigest())
    known = rest.groupBy(*_NODE).agg(*sums, *same, F.coalesce(F.max("ends_sha256"), nothing).alias("ends_sha256"))
    parents = nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("above"))
    return known.join(parents, ["parent_high", "parent_low"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("above")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )
