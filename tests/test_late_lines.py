"""Streams count every line once, however late it comes; all lines are made up."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from wordloom.operators import counts as K
from wordloom.streaming import corpus as S


def arrive(spark, folder, number, rows):
    """Put lines (id, shard, text, day of export) into a new file of the stream's folder."""
    start = dt.datetime(2022, 1, 1)
    lines = [(i, shard, "wiki_00", i, None, text, start + dt.timedelta(days=day)) for i, shard, text, day in rows]
    spark.createDataFrame(lines, S.LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part={number}"))


def lines_of(spark, folder):
    return S.read_line_stream(spark, os.path.join(folder, "part=*"), 1)


def test_lines_exported_weeks_apart(spark, scratch):
    folder = os.path.join(scratch, "in")
    for number, day in enumerate((30, 29, 1, 0)):
        arrive(spark, folder, number, [(number, "AA", "token", day)])
    arrive(spark, folder, 9, [(0, "AA", "token", 30)])
    S.run_updates(S.token_count_stream(lines_of(spark, folder)), os.path.join(scratch, "state"), os.path.join(scratch, "out"))
    counted = spark.read.parquet(os.path.join(scratch, "out", "*")).agg(F.max("count")).first()[0]
    assert counted == 4


def test_shard_goes_on_after_a_stop(spark, scratch):
    folder = os.path.join(scratch, "in")
    at = [os.path.join(scratch, name) for name in ("checkpoint", "state", "out")]
    run = lambda: {tuple(r) for r in S.run_cumulative_frequent_words(lines_of(spark, folder), *at, min_count=1).select("through_shard", "token", "count").collect()}
    arrive(spark, folder, 1, [(1, "AA", "alpha", 0), (2, "AB", "bravo", 0)])
    assert run() == {("AA", "alpha", 1), ("AB", "alpha", 1), ("AB", "bravo", 1)}
    arrive(spark, folder, 2, [(3, "AB", "bravo charlie", 0), (4, "AC", "delta", 0)])
    through = {"AA": {"alpha": 1}, "AB": {"alpha": 1, "bravo": 2, "charlie": 1}}
    through["AC"] = through["AB"] | {"delta": 1}
    assert run() == {(shard, token, n) for shard, words in through.items() for token, n in words.items()}


def test_overflowing_key_of_one_run_is_reported(spark):
    parsed = spark.createDataFrame([("a", "k", 2**62), ("a", "k", 2**62), ("b", "x", 1)], "run string, key string, count long")
    found = {(r.key, r.previous_count, r["count"]) for r in K.count_run_differences(K.merged_run_counts(parsed)).collect()}
    assert found == {("k", None, None), ("x", None, 1)}
