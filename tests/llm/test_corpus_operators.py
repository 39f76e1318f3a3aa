"""Operators that compare documents with each other, against brute force on small rows."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from patfrac.llm import language_model, repeated_passages, suffix_array

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return SPLIT.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: near and exact copies, shared passages, shared lines, empty and very short texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base, passage = text(120), text(40)
    rows = [None, "", " \n ", "one", "One", "two words", "three short words", "a" * 300, "ab" * 400]
    for i in range(60):
        changed = base.split()
        for place in rng.sample(range(120), rng.randint(0, 6)):
            changed[place] = rng.choice(vocabulary)
        rows.append(" ".join(changed))
        rows.append("\n".join([text(rng.randint(1, 30)), passage, text(rng.randint(1, 9)), passage[: rng.randint(50, len(passage))]]))
        rows.append(text(rng.randint(4, 30)))
    rows += [base] * 20
    numbered = [(i, t, "x") for i, t in enumerate(rows)] + [(4, "One", "x")]
    return spark.createDataFrame(numbered, "doc_id long, text string, node string").repartition(5)


def test_removed_windows_equal_brute_force(docs):
    texts = dict(sorted((r.doc_id, (r.text or "").encode()) for r in docs.collect()))
    seen, expected = set(), {}
    for i, data in texts.items():
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = [True] * 100
            seen.add(data[k : k + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected[i] = (i, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest(), kept)
    found = repeated_passages.remove_repeats(docs).collect()
    assert len(found) == docs.count()
    assert sum(e[2] for e in expected.values()) > 5000
    assert all((*r[:5], bytes(r[5])) == expected[r.doc_id] for r in found)


def test_suffix_array_and_common_prefixes():
    rng = random.Random(3)
    for _ in range(500):
        text = [rng.randint(1, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 30))] + [0]
        order = suffix_array.suffix_array(np.array(text)).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])
        shared = suffix_array.common_prefixes(np.array(text), np.array(order))
        for a, b in zip(order, order[1:]):
            n = shared[b]
            assert text[a : a + n] == text[b : b + n] and text[a + n] != text[b + n]


def test_scores(docs):
    tokens = {r.doc_id: [*words(r.text), "\n"] for r in docs.distinct().collect()}
    rows = [r.doc_id for r in docs.collect()]
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 10 == 0}
    counts = collections.Counter(w for i in rows if i not in held for w in tokens[i])
    total, types = sum(counts.values()), len(counts)
    found = language_model.score_documents(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(base)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(tokens[r.doc_id]), total)
        assert r.n_known == sum(counts[w] > 0 for w in tokens[r.doc_id])
    # Held-out texts are more likely under the model than under word frequencies alone.
    assert sum(r.score for r in found if r.held_out) > sum(r.base_score for r in found if r.held_out)
