"""Streaming jobs over small hand-made files: arrival order and restarts do not change results."""

from __future__ import annotations

import datetime as dt

from wordloom.operators import articles as A
from wordloom.streaming import tables as ST


def _article(aid, rev_day, title):
    ts = dt.datetime(2024, 1, rev_day)
    return (aid, title, f"https://example.invalid/{aid}", "AA", "wiki_00", None, False, ts, ts)


def test_article_index_ignores_arrival_order(spark, scratch):
    # made-up article rows: article 1 revised three times, article 2 once, one exact copy
    rows = [_article(1, 3, "third"), _article(2, 1, "only"), _article(1, 1, "first"), _article(1, 2, "second"), _article(1, 3, "third")]
    schema = ST.ARTICLE_SCHEMA
    folder = f"{scratch}/in"
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folder)
    stream = ST.read_stream(spark, folder, schema, 1)
    first = ST.run_article_index(stream, f"{scratch}/ck", f"{scratch}/index")
    expected = A.latest_revisions(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, expected.collect()))
    titles = {r["article_id"]: r["title"] for r in first.collect()}
    assert titles == {1: "third", 2: "only"}
    # a restart with no new files changes nothing
    again = ST.run_article_index(ST.read_stream(spark, folder, schema, 1), f"{scratch}/ck", f"{scratch}/index")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_token_stream_counts_a_redelivered_line_once(spark, scratch):
    from wordloom.operators import frequency as Fq
    from wordloom.streaming import corpus as S

    base = dt.datetime(2024, 3, 1)

    def line(i, text):
        return (i, "AA", "wiki_00", i, 1, text, base + dt.timedelta(minutes=i))

    # made-up lines; line 2 is delivered again in a later batch
    batches = [
        [line(1, "alpha bravo 12"), line(2, "charlie alpha")],
        [line(2, "charlie alpha"), line(3, "delta  007 alpha")],
        [line(4, None), line(5, "")],
    ]
    folder = f"{scratch}/in"
    for rows in batches:
        spark.createDataFrame(rows, S.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    got = S.run_token_counts(S.read_line_stream(spark, folder, 1), f"{scratch}/ck", f"{scratch}/out")
    distinct = spark.createDataFrame([r for rows in batches for r in rows], S.LINE_SCHEMA).dropDuplicates(["line_id"])
    expected = Fq.token_counts(distinct)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert dict(map(tuple, got.collect()))["alpha"] == 3


def test_hourly_counts_accept_late_lines(spark, scratch):
    from wordloom.streaming import corpus as S

    t0 = dt.datetime(2024, 3, 5, 10, 15)

    def line(i, text, at):
        return (i, "AA", "wiki_00", i, 1, text, at)

    # made-up lines: the third arrives two days late; the last, without text, only
    # moves the watermark past every window
    batches = [
        [line(1, "alpha bravo", t0), line(2, "alpha", t0 + dt.timedelta(hours=1))],
        [line(3, "charlie alpha", t0 - dt.timedelta(days=2))],
        [line(4, None, t0 + dt.timedelta(days=9))],
    ]
    folder = f"{scratch}/in"
    for rows in batches:
        spark.createDataFrame(rows, S.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    got = S.run_hourly_token_counts(S.read_line_stream(spark, folder, 1), f"{scratch}/ck", f"{scratch}/out")
    rows = {(r["window_start"], r["token"]): r["count"] for r in got.collect()}
    hour = dt.datetime(2024, 3, 5, 10)
    assert rows == {
        (hour, "alpha"): 1,
        (hour, "bravo"): 1,
        (hour + dt.timedelta(hours=1), "alpha"): 1,
        (hour - dt.timedelta(days=2), "charlie"): 1,
        (hour - dt.timedelta(days=2), "alpha"): 1,
    }


def test_neighbour_batches_store_their_own_lines_only(spark, scratch):
    from wordloom.sources import snapshots
    from wordloom.streaming import corpus as S

    def line(i, text):
        return (i, "AA", "wiki_00", i, 1, text, dt.datetime(2024, 3, 1))

    # made-up lines; line 1 is delivered again in the second batch
    folder = f"{scratch}/in"
    for rows in ([line(1, "alpha bravo")], [line(1, "alpha bravo"), line(2, "bravo alpha")], [line(3, None)]):
        spark.createDataFrame(rows, S.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    got = S.run_neighbour_counts(S.read_line_stream(spark, folder, 1), f"{scratch}/ck", f"{scratch}/out")
    assert sorted(map(tuple, got.collect())) == [("alpha", "bravo", 2), ("bravo", "alpha", 2)]
    stored = snapshots.read_batches(spark, f"{scratch}/out")
    assert {r["count"] for r in stored.collect()} == {1}
    # ids are kept on disk, and the session's own setting is as before
    with open(f"{scratch}/ck/offsets/0") as f:
        assert "RocksDB" in f.read()
    assert spark.conf.get(S.STATE_STORE, None) is None


def test_pair_batches_store_what_their_own_lines_add(spark, scratch):
    from wordloom.sources import snapshots
    from wordloom.streaming import corpus as S

    def line(i, text, file="wiki_00"):
        return (i, "AA", file, i, 1, text, dt.datetime(2024, 3, 1))

    # made-up lines; line 2 comes last and parts the pair that lines 1 and 3 would make
    batches = [
        [line(1, "alpha bravo of charlie"), line(3, "delta")],
        [line(3, "delta"), line(4, "of"), line(5, "alpha bravo"), line(6, "other", "wiki_01")],
        [line(2, "extra 77")],
    ]
    folder = f"{scratch}/in"
    for rows in batches:
        spark.createDataFrame(rows, S.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    got = S.run_pair_counts(S.read_line_stream(spark, folder, 1), f"{scratch}/ck", f"{scratch}/out")
    tokens = "alpha bravo charlie extra 77 delta alpha bravo".split()
    expected = {pair: list(zip(tokens, tokens[1:])).count(pair) for pair in zip(tokens, tokens[1:])}
    assert {(r.first_token, r.second_token): r["count"] for r in got.collect()} == expected
    # one row for each line with tokens and each different pair inside the lines of a batch
    assert snapshots.read_batches(spark, f"{scratch}/out").count() == 5 + 4


def test_text_files_that_landed_together_are_ingested_together(spark, scratch):
    import os

    from wordloom.sources import snapshots
    from wordloom.streaming import corpus as S

    def land(shard, name, text):
        os.makedirs(f"{scratch}/in/{shard}", exist_ok=True)
        with open(f"{scratch}/in/{shard}/{name}", "w") as f:
            f.write(text)

    def run():
        rows = S.run_text_folder_ingest(spark, f"{scratch}/in/*", f"{scratch}/ck", f"{scratch}/table").collect()
        return sorted(map(tuple, rows)), snapshots.versions(spark, f"{scratch}/table", "batch=")

    land("AA", "wiki_00", "one\n\ntwo\n")
    land("AA", "wiki_01", "three\n")
    land("AB", "wiki_00", "four\nfive\n")
    first = [("AA", "wiki_00", 1, "one"), ("AA", "wiki_00", 2, ""), ("AA", "wiki_00", 3, "two"), ("AA", "wiki_01", 1, "three"), ("AB", "wiki_00", 1, "four"), ("AB", "wiki_00", 2, "five")]
    assert run() == (first, [0])
    # another file lands after a stop
    land("AC", "wiki_00", "six\n")
    assert run() == ([*first, ("AC", "wiki_00", 1, "six")], [0, 1])
