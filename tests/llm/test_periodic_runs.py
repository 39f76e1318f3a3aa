"""Periodic stretches of texts, against a search that tries every period at every place."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from patfrac.llm.common_extensions import CommonExtensions
from patfrac.llm.periodic_runs import find_runs


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(24, 3 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_common_extensions_equal_comparison_word_by_word():
    rng = random.Random(3)
    words = np.array([rng.randrange(2) for _ in range(700)] + [5, 6, 5, 6] * 100 + [9])
    i, j = (np.array([rng.randrange(len(words) - 1) for _ in range(3000)]) for _ in range(2))
    i, j = i[i != j], j[i != j]
    text = words.tolist()
    for a, b, length in zip(i.tolist(), j.tolist(), CommonExtensions(words).at(i, j).tolist()):
        assert text[a : a + length] == text[b : b + length]
        assert max(a, b) + length == len(text) or text[a + length] != text[b + length]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts of few different words, with stretches that repeat one to ten times."""
    rng = random.Random(8)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "a " * 23), (5, "a " * 24), (6, "B b " * 30), (7, "é é " * 25), (None, "x y z " * 9)]
    for i in range(80):
        letters = "ab" if i % 3 else "abcdefghijkl"
        words = rng.choices(letters, k=rng.randint(0, 150))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = (rng.choices(letters, k=rng.randint(1, 40)) * rng.randint(1, 10))[: rng.randint(1, 200)]
        rows.append((10 + i, rng.choice(" \n").join(words)))
    rows += [rows[9], (8, "one two three four " * 60_000)]
    return spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, runs int").repartition(3)


def test_runs_equal_brute_force(docs):
    found = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.n_words, r.collapsed) for r in find_runs(docs).collect() if r.doc_id != 8)
    expected = []
    for row in docs.where("doc_id is null or doc_id <> 8").collect():
        words = re.findall("[^\x20\x09-\x0D]+", row.text or "")
        runs = all_runs(words)
        repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((row.doc_id or 0, runs, len(words), " ".join(w for k, w in enumerate(words) if k not in repeated)))
    assert found == sorted(expected)
    assert sum(bool(r[1]) for r in found) > 20


def test_very_long_text(docs):
    row = find_runs(docs.where("doc_id = 8")).first()
    assert [tuple(r) for r in row.runs] == [(0, 240_000, 4)]
    assert row.collapsed == "one two three four"


def test_empty_table(docs):
    assert find_runs(docs.limit(0)).count() == 0
