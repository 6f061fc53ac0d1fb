"""The stages in order, on made-up odd rows and on whole tables."""

from __future__ import annotations

import os

from corpus_pipeline import STAGES, run


def test_odd_rows(spark, scratch):
    words = " ".join(f"word{i}" for i in range(40))
    rows = [(1, words, "en"), (2, words + " x", "en"), (2, words + " x", "en"), (3, None, None), (4, "", "en"), (None, words.upper() + " a@b.cd", None)]
    rows += [(5, "to a@b.cd " + " ".join(f"other{i}" for i in range(40)), "en")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, n_chars long, ids string")
    spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, quality int").write.parquet(os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([(1, "none")], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    for some in (docs, docs.limit(0)):
        for name, stage in STAGES[:-1]:
            some = stage(spark, some, scratch)
            assert some.columns == docs.columns
        last = {r.doc_id: r for r in some.collect()}
        assert all(r.exact for r in STAGES[-1][1](spark, some, scratch).collect())
        assert set(last) in ({None, 1, 5}, set())
    assert not last


def test_whole_documents(spark, sf_mid):
    rows = run(spark, sf_mid).collect()
    assert 0 < len(rows) < spark.read.parquet(f"{sf_mid}/documents.parquet").count()
    assert all(r.exact and r.n_tokens == len(r.ids) for r in rows)
