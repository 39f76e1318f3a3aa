"""The tree of shared beginnings, against one built in a dictionary."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from patfrac.llm.conversation_trie import prefix_tree
from patfrac.llm.node_table import NodeTable


def brute_force(conversations):
    members = collections.defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, ids in members.items():
        words = len(re.findall("[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * words
    ends = {node: ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node)) for node, ids in members.items()}
    return sorted(
        (min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), children[node], leaves[node], saved[node],
         hashlib.sha256(ends[node].encode()).hexdigest())
        for node, ids in members.items()
    )


def found(tree):
    return sorted(tuple(-1 if v is None else v for v in row) for row in tree.collect())


def test_table_gives_each_digest_its_own_slot():
    digests = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    digests[1000:2000, 0] = digests[:1000, 0]  # one half equal
    table = NodeTable(np.concatenate([digests, digests[:99]]))
    assert sorted(table.slots(digests).tolist()) == list(range(5000))
    with pytest.raises(KeyError):
        table.slots(digests + np.uint64(1))
    assert len(NodeTable(digests[:0])) == 0


def test_tree_equals_brute_force(spark):
    """Made-up chats of few different turns, one very long, with nulls, copies and conversations without turns."""
    rng = random.Random(4)
    turns = [("user", "a b"), ("user", ""), ("bot", "a b"), ("bot", " one\ntwo three "), ("", "x"), ("us", "era b")]
    chats = {c: rng.choices(turns, weights=[9, 1, 3, 3, 1, 1], k=rng.randint(0, 6)) for c in range(-5, 300)}
    chats |= {c: chats[7] for c in range(1000, 1400)} | {2000: [turns[k % 5] for k in range(90)], 2001: [turns[k % 5] for k in range(70)]}
    rows = [(c, None if k == 0 else k, r or None, t or None, "?") for c, chat in chats.items() for k, (r, t) in enumerate(chat)]
    rng.shuffle(rows)
    schema = "conv_id long, turn long, role string, text string, depth string"
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", "?")], schema).repartition(5)
    names = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert found(prefix_tree(table, names)) == brute_force(chats)
    assert found(prefix_tree(table)) == brute_force({c: chat for c, chat in chats.items() if chat})


def test_tied_turns_and_empty_table(spark):
    rows = spark.createDataFrame([(1, 0, "a", "x"), (1, 0, "b", "y"), (2, 0, "b", "y"), (2, 0, "a", "x")], "conv_id long, turn long, role string, text string")
    assert [r.n_convs for r in prefix_tree(rows).collect()] == [2, 2, 2]
    assert prefix_tree(rows.limit(0)).count() == 0
