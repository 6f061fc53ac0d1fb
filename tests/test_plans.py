"""Physical plans: pruned scans, no Python in the hot path, shared shuffles, top-k operators."""

from __future__ import annotations

import re

import pytest

from wordloom.operators import cooccurrence, frequency
from wordloom.plans import corpus as C
from wordloom.session import materialize
from wordloom.sources import tables


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("\n+- == Initial Plan ==")[0]


def test_counting_reads_two_columns_and_runs_no_python(spark, sf_small):
    lines = tables.corpus_lines(spark, sf_small, columns=["text"])
    plan = frequency.token_counts(lines)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line_id:bigint,text:string>" in plan or "[line_id#" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_shard_filter_reaches_the_scan(spark, sf_small):
    lines = tables.corpus_lines(spark, sf_small, shards=["AA"], columns=["text"])
    plan = frequency.frequent_words(lines)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(shard,AA)" in plan or "In(shard, [AA])" in plan


def test_top_k_is_take_ordered(spark, sf_small):
    lines = tables.corpus_lines(spark, sf_small, columns=["text"])
    plan = frequency.top_words(lines)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, sf_small):
    plan = C.top_words_per_shard(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("pairs", [cooccurrence.token_pair_counts, cooccurrence.skipping_number_words, cooccurrence.adjacent_number_words])
def test_pairs_never_shuffle_text(spark, sf_small, capsys, pairs):
    counts = pairs(tables.corpus_lines(spark, sf_small, columns=["text"], dedupe=False))
    counts.explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert len(shuffled) >= 4 and not any("text#" in columns for columns in shuffled)
    plan = _final_plan(counts)
    assert "ReusedExchange" in plan and "EvalPython" not in plan


def test_article_keywords_cut_the_text_once(spark, sf_small):
    plan = _final_plan(C.article_keywords(spark, sf_small))
    assert plan.count("Generate explode") == 1 and "ReusedExchange" in plan


def test_text_folders_are_cut_once_for_tokens_and_pairs(spark, scratch, monkeypatch):
    spark.createDataFrame([("alpha bravo",), ("Bravo 12",)], "value string").write.text(f"{scratch}/texts")
    stored = []
    monkeypatch.setattr(C, "materialize", lambda df, name: stored.append(df) or materialize(df, name))
    C.text_folder_counts(spark, f"{scratch}/texts")
    plan = _final_plan(stored[0])
    assert len(re.findall("regexp_extract_all", plan)) == 1
