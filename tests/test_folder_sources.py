"""Folders read and written through the storage API: mixed CSV headers, line numbers, single files, safe replacement."""

from __future__ import annotations

import os

import pytest
from wordloom.operators.cooccurrence import neighbour_stripe_segments, neighbour_stripes, stripe_entries
from wordloom.operators.passengers import above_imputed_mean, imputed_age_mean
from wordloom.session import materialize, temporary_tables
from wordloom.sources import sinks
from wordloom.sources.folders import new_folder
from wordloom.sources.text_files import read_ordered_lines


def put(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_numbered_without_shuffling_text(spark, scratch):
    expected = []
    for name in ("b/2", "a/9", "a/10"):
        lines = [f"{name} {i} {'x' * (i % 50)}" for i in range(500)]
        put(f"{scratch}/{name}", "\n".join(lines) + "\n")
    for name in ("a/10", "a/9", "b/2"):
        expected += [f"{name} {i} {'x' * (i % 50)}" for i in range(500)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        df = read_ordered_lines(spark, [f"{scratch}/a", f"{scratch}/b"])
        rows = {r.line_id: r.text for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == dict(enumerate(expected, start=1))
    shuffles = [line for line in plan(df).splitlines() if "Exchange" in line and "BroadcastExchange" not in line]
    assert not shuffles


def test_a_failed_job_leaves_the_old_result(spark, scratch):
    out = f"{scratch}/out"
    sinks.write_lines(spark.createDataFrame([("old",)], "v string"), "v", out)
    broken = spark.range(3).selectExpr("cast(raise_error('made to fail') as string) as v")
    with pytest.raises(Exception, match="made to fail"):
        sinks.write_lines(broken, "v", out)
    assert [r.value for r in spark.read.text(out).collect()] == ["old"] and os.listdir(scratch) == ["out"]
    with pytest.raises(FileExistsError), new_folder(spark, out, replace=False):
        pass
    sinks.write_lines(spark.createDataFrame([("new",)], "v string"), "v", out)
    assert [r.value for r in spark.read.text(out).collect()] == ["new"]
    kept = [f for f in os.listdir(scratch) if f.startswith("out.old-")]
    assert [r.value for r in spark.read.text(f"{scratch}/{kept[0]}").collect()] == ["old"]


def test_only_the_delivery_is_left(spark, scratch):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(root))
    compute = lambda _: materialize(materialize(spark.range(5), "step").selectExpr("id + 1 as id"), "other-step")
    result = sinks.deliver(spark, "made-up-job", f"{scratch}/out", compute, lambda df, out: sinks.write_key_count(df, "id", "id", out))
    new = set(os.listdir(root)) - before
    assert sorted(r.id for r in result.collect()) == [1, 2, 3, 4, 5]
    assert len(new) == 1 and new.pop().startswith("made-up-job")
    before = set(os.listdir(root))
    with pytest.raises(ZeroDivisionError):
        sinks.deliver(spark, "made-up-job", f"{scratch}/out", compute, lambda df, out: 1 / 0)
    with temporary_tables(spark):
        assert materialize(spark.range(2), "inside").count() == 2
    assert set(os.listdir(root)) == before


def test_registered_mean_over_many_groups(spark):
    people = spark.range(1000).selectExpr("concat('Oak, ', id) as Name", "if(id % 5 = 0, null, cast(id % 60 as double)) as Age")
    mean = imputed_age_mean(people).first()[0]
    found = above_imputed_mean(spark, people, group_rows=90)
    assert sorted(r.Name for r in found.collect()) == sorted(r.Name for r in people.where(f"Age > {mean}").collect())
    assert above_imputed_mean(spark, people.limit(0)).count() == 0


def test_wide_stripes_in_segments(spark):
    lines = spark.range(3000).selectExpr("concat('hub word', lpad(conv(id, 10, 26), 5, '0')) as text").selectExpr("translate(text, '0123456789ABCDEFGHIJKLMNOP', 'abcdefghijklmnopqrstuvwxyz') as text")
    lines = lines.unionByName(spark.createDataFrame([("hub other",), ("x",), (None,)], "text string"))
    segments = neighbour_stripe_segments(lines, 100).cache()
    whole = {r.token: r.stripe for r in neighbour_stripes(lines).collect()}
    joined = {}
    for r in segments.orderBy("token", "segment").collect():
        assert len(r.stripe) <= 100 and (not r.stripe or (min(r.stripe), max(r.stripe)) == (r.first_neighbour, r.last_neighbour))
        assert r.neighbours == len(whole[r.token]) and not set(r.stripe) & set(joined.setdefault(r.token, {}))
        joined[r.token] |= r.stripe
    assert joined == whole and len(whole["hub"]) == 3001
    assert [tuple(r) for r in stripe_entries(segments, "hub", "other").collect()] == [("hub", "other", 1)]
    assert stripe_entries(segments, "hub").count() == 3001


def test_tasks_of_segments_follow_the_lines(spark, monkeypatch):
    from wordloom.operators import cooccurrence as C

    key, seen, place = "spark.sql.shuffle.partitions", [], C.ranking.with_position
    before = spark.conf.get(key)
    monkeypatch.setattr(C.ranking, "with_position", lambda *a, **k: seen.append(spark.conf.get(key)) or place(*a, **k))
    monkeypatch.setattr(C, "LINES_PER_TASK", 10, raising=False)
    lines = spark.range(300).selectExpr("'hub token' as text")
    assert [tuple(r) for r in neighbour_stripe_segments(lines).select("token", "neighbours").collect()] in ([("hub", 1), ("token", 0)], [("token", 0), ("hub", 1)])
    assert seen == ["30"] and spark.conf.get(key) == before
