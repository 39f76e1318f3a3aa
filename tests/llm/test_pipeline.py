"""The whole corpus pipeline over a small made-up folder of tables."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents_only(spark, scratch):
    """Made-up English prose with copies, near copies, a benchmark item, junk and nulls."""
    rng = random.Random(6)
    common = "the of and to in is that it for was on are with as be at this have from by".split()
    others = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(4, 9))) for _ in range(3000)]
    sentence = lambda: " ".join(rng.choice(common) if rng.random() < 0.4 else rng.choice(others) for _ in range(rng.randint(9, 16))).capitalize() + "."
    prose = ["\n".join(sentence() for _ in range(9)) for _ in range(12)]
    item = " ".join(sentence() for _ in range(3))
    texts = dict(enumerate(prose)) | {20: prose[0], 21: prose[1].replace(" the ", " a ", 1), 22: f"{prose[11]}\n{sentence()}\n{item}\n{sentence()}", 23: None, 24: "", 25: "# " * 90}
    rows = [(i, t, None, "own", None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/corpus/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/corpus/benchmark.parquet")
    found = corpus_pipeline.run(spark, f"{scratch}/corpus").collect()
    assert sorted(r.doc_id for r in found) == list(range(12))
    assert all(r.n_tokens > 50 for r in found)
