"""Passenger analytics, list reconciliation, count-file parsing and file round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wordloom.operators import counts as K
from wordloom.operators import reconcile as R
from wordloom.sources import count_files, text_files

# Made-up passengers: a quoted nickname, a name without a comma, missing ages, a tie with the mean.
PASSENGER_CSV = "\n".join(
    [
        "PassengerId,Survived,Name,Age",
        '1,0,"Alder, Mr. Ben",40',
        '2,1,"Alder, Mrs. Cora",40',
        '3,1,"Birch, Ms. Dana ""Dee""",36',
        '4,0,"de Cedar, Mr. Eli",50.5',
        '5,1,"Elm, Miss. Fay",2',
        '6,0,"Fir, Mr. Gus",',
        '7,0,"Gum, Mr. Hal",',
        "8,1,Hazel,30",
        '9,0,"Ivy, Mr. Jo",18.5',
        '10,1,"Juniper, Dr. Kim",31',
    ]
) + "\n"


@pytest.fixture()
def pax(spark, scratch):
    path = os.path.join(scratch, "pax.csv")
    with open(path, "w") as fh:
        fh.write(PASSENGER_CSV)
    return path


def test_list_reconciliation(spark):
    # made-up lists A and B
    a = spark.createDataFrame(
        [(1, "same", 1.0), (2, "changed", 2.0), (3, "only_a", 4.0), (4, "null_both", None), (5, "duplicate", 6.0), (6, "duplicate", None)],
        "row_no long, LastName string, Age double",
    )
    b = spark.createDataFrame(
        [(1, "same", 1.0), (2, "changed", 3.0), (3, "only_b", 5.0), (4, "null_both", None), (5, "duplicate", 6.0)],
        "row_no long, LastName string, Age double",
    )
    missing = {r["LastName"] for r in R.missing_value_rows(a, b).collect()}
    assert missing == {"only_a", "only_b", "null_both"}
    status = {r["LastName"]: r["status"] for r in R.value_differences(a, b).collect()}
    assert status == {"only_a": "only_a", "only_b": "only_b", "changed": "changed"}
    with pytest.raises(ValueError, match="LastName"):
        R.align(a.withColumnRenamed("LastName", "Surname"), b)


@pytest.mark.parametrize(
    "value,key,count",
    [
        ("word\t12", "word", 12),
        ("word 12", "word", 12),
        ("word\t12 ", "word", 12),
        ("a:b\t+7", "a:b", 7),
        ("w\t-3", "w", -3),
        ("\t5", "", 5),
        ("", None, None),
        ("word", None, None),
        ("a b c", None, None),
        ("w\t1e3", None, None),
        ("w\t12.0", None, None),
        ("w\t99999999999999999999", None, None),
        (" w\t1", None, None),
    ],
)
def test_count_line_parsing(spark, value, key, count):
    row = count_files.parse_counts(spark.createDataFrame([(value,)], "value string")).first()
    assert (row["key"], row["count"], row["valid"]) == (key, count, count is not None)


def test_count_runs(spark):
    # made-up count output lines of three runs
    lines = spark.createDataFrame(
        [
            ("output_AA", "p0", 1, "a\t1"),
            ("output_AA", "p0", 2, "b\t2"),
            ("output_AA", "p1", 1, "a\t3"),
            ("output_AB", "p0", 1, "a\t4"),
            ("output_AB", "p0", 2, "c\t1"),
            ("output_AB", "p0", 3, "junk"),
            ("output_AC", "p0", 1, "a\t4"),
        ],
        "run string, part_file string, line_no int, value string",
    )
    parsed = K.parse_count_lines(lines)
    merged = {(r[0], r[1]): r[2] for r in K.merged_run_counts(parsed).collect()}
    assert merged == {("output_AA", "a"): 4, ("output_AA", "b"): 2, ("output_AB", "a"): 4, ("output_AB", "c"): 1, ("output_AC", "a"): 4}
    diffs = {(r["run"], r["key"]): (r["previous_count"], r["count"]) for r in K.count_run_differences(K.merged_run_counts(parsed)).collect()}
    assert diffs == {("output_AB", "b"): (2, None), ("output_AB", "c"): (None, 1), ("output_AC", "c"): (1, None)}
    ranked = [(r["run"], r["key"], r["position"]) for r in K.count_file_sort(parsed).orderBy("run", "position").collect()]
    assert ranked[:3] == [("output_AA", "a", 1), ("output_AA", "b", 2), ("output_AA", "a", 3)]
    assert K.count_line_quarantine(lines).count() == 1


def test_corpus_text_files_round_trip_with_many_splits(spark, scratch):
    # made-up lines: tabs, trailing spaces, carriage returns and non-ASCII text survive
    rows = [("AA", "wiki_00", i, f"line {i}\t end  " if i % 7 else None) for i in range(1, 400)]
    rows += [("AB", "wiki_00", 1, "café \r inside"), ("AB", "wiki_01", 1, "")]
    df = spark.createDataFrame(rows, "shard string, file_name string, line_no int, text string")
    text_files.write_corpus_files(df, scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        back = text_files.read_corpus_files(spark, [f"{scratch}/AA", f"{scratch}/AB"])
        got = sorted(map(tuple, back.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = sorted((s, f, n, t if t is not None else "") for s, f, n, t in rows)
    assert got == expected


def test_position_numbering_is_gap_free(spark):
    from wordloom.operators.ranking import with_position, with_position_per_group

    df = spark.range(0, 5000).select((F.col("id") % 37).alias("g"), (F.col("id") * 7 % 101).alias("v"), "id").repartition(7)
    got = with_position(df, [F.asc("v"), F.asc("id")]).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, 5001))
    assert [(r["v"], r["id"]) for r in got] == sorted((r["v"], r["id"]) for r in got)
    per = with_position_per_group(df, "g", [F.asc("id")]).collect()
    by_group = {}
    for r in per:
        by_group.setdefault(r["g"], []).append((r["id"], r["position"]))
    for items in by_group.values():
        items.sort()
        assert [p for _, p in items] == list(range(1, len(items) + 1))
