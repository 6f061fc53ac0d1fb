"""Jobs that deliver files write the formats and orders their readers expect."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from wordloom.plans import corpus as C
from wordloom.plans import tables as T
from wordloom.sources import count_files


def _lines(folder):
    files = sorted(f for f in glob.glob(f"{folder}/part-*") if os.path.getsize(f) > 0)
    out = []
    for f in files:
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return files, out


@pytest.fixture(scope="module")
def tables_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.001")


def test_token_counts_key_count_lines(spark, tables_dir, scratch):
    result = C.token_counts(spark, tables_dir, out=f"{scratch}/counts")
    _, lines = _lines(f"{scratch}/counts")
    parsed = {line.split("\t")[0]: int(line.split("\t")[1]) for line in lines}
    assert parsed == {r["token"]: r["count"] for r in result.collect()}


def test_top_words_single_file_most_frequent_first(spark, tables_dir, scratch):
    result = C.top_words(spark, tables_dir, k=20, out=f"{scratch}/top")
    files, lines = _lines(f"{scratch}/top")
    assert len(files) == 1
    expected = [f"({r['token']},{r['count']})" for r in result.orderBy("rank").collect()]
    assert lines == expected


def test_ranked_words_two_job_form(spark, tables_dir, scratch):
    result = C.ranked_words(spark, tables_dir, out=f"{scratch}/ranked")
    files, lines = _lines(f"{scratch}/ranked/ranked")
    assert len(files) == 1
    ordered = result.orderBy("position").collect()
    assert lines == [f"{r['token']}\t{r['count']}" for r in ordered]
    assert [r["position"] for r in ordered] == list(range(1, len(ordered) + 1))
    between = count_files.read_count_folder(spark, f"{scratch}/ranked/between")
    assert between.where(~F.col("valid")).count() == 0


def test_ranked_number_words_two_job_form(spark, tables_dir, scratch):
    plain = {(r[0], r[1]): r[2] for r in C.ranked_number_words(spark, tables_dir).select("number", "word", "position").collect()}
    staged = C.ranked_number_words(spark, tables_dir, out=f"{scratch}/nw")
    assert {(r[0], r[1]): r[2] for r in staged.select("number", "word", "position").collect()} == plain


def test_count_file_sort_writes_one_file_per_run(spark, tables_dir, scratch):
    result = T.count_file_sort(spark, tables_dir, out=f"{scratch}/sorted")
    runs = [r[0] for r in result.select("run").distinct().collect()]
    for run in runs:
        files, lines = _lines(f"{scratch}/sorted/run={run}")
        assert len(files) == 1
        expected = [f"{r['key']}\t{r['count']}" for r in result.where(F.col("run") == run).orderBy("position").collect()]
        assert lines == expected


def test_stripes_text_lines(spark, tables_dir, scratch):
    lines = C.neighbour_stripes_text_output(spark, tables_dir, out=f"{scratch}/stripes").collect()
    stripes = C.neighbour_stripes(spark, tables_dir).count()
    assert len(lines) == stripes
    assert all("\t{" in r["value"] for r in lines)


def test_clean_corpus_lines_tables(spark, tables_dir, scratch):
    clean = T.clean_corpus_lines(spark, tables_dir, out=scratch)
    report = spark.read.parquet(f"{scratch}/report").first()
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert clean.count() + quarantine.count() == report["lines"]
    assert report["repeated_copies_dropped"] == report["rows"] - report["lines"]
    assert quarantine.where(F.col("text").isNotNull()).count() == 0


def test_article_index_upsert_snapshots(spark, tables_dir, scratch):
    first = T.article_index_latest(spark, tables_dir, index=f"{scratch}/index")
    again = T.article_index_latest(spark, tables_dir, index=f"{scratch}/index")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert os.path.isdir(f"{scratch}/index/v=000000000002")
