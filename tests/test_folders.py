"""Jobs over folders of text and CSV files, on small folders that the tests write."""

from __future__ import annotations

import os

import pytest

from tests.helpers import spark_rows
from wordloom.plans.corpus import text_folder_counts
from wordloom.plans.tables import csv_folder_differences, passenger_age_report
from wordloom.sources.text_files import read_corpus_files, write_corpus_files


def put(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_text_folders_run_on_into_each_other(spark, scratch):
    put(f"{scratch}/b c/1", "Gamma x 12\n")
    put(f"{scratch}/a+b/2", "\nbravo!\nbravo\n")
    put(f"{scratch}/a+b/1", "alpha, alpha")
    got = text_folder_counts(spark, [f"{scratch}/b c", f"{scratch}/a+b"], out=f"{scratch}/out")
    expected = {("token", "alpha", 1), ("token", "bravo", 1), ("token", "gamma", 1), ("token", "12", 1)}
    expected |= {("pair", "alpha:bravo", 1), ("pair", "bravo:gamma", 1), ("pair", "gamma:12", 1)}
    assert set(spark_rows(got)) == expected
    assert {r.value for r in spark.read.text(f"{scratch}/out").collect()} == {f"{item}\t{n}" for _, item, n in expected}
    alone = text_folder_counts(spark, f"{scratch}/b c")
    assert {r.item for r in alone.collect()} == {"gamma", "12", "gamma:12"}


def test_names_of_text_files_survive(spark, scratch):
    rows = {("A A", "w+0%1", 1, "x"), ("A A", "w+0%1", 2, ""), ("B=é", "w", 1, "y")}
    lines = spark.createDataFrame(list(rows), "shard string, file_name string, line_no int, text string")
    write_corpus_files(lines, f"{scratch}/out")
    assert set(spark_rows(read_corpus_files(spark, f"{scratch}/out/*"))) == rows


def test_csv_folders(spark, scratch):
    put(f"{scratch}/a/1.csv", 'LastName,Age\nOak,3\nOak,3.0\n" Oak",3\n,\n"""Elm",\n')
    put(f"{scratch}/b/1.csv", 'Age,LastName\n3,Oak\n,""\n')
    put(f"{scratch}/b/2.csv", "Age,LastName\n4,Yew\n")
    put(f"{scratch}/c/1.csv", "Name,Age\nOak,3\n")
    expected = {("Oak", 3.0, 2, 1), (" Oak", 3.0, 1, 0), ('"Elm', None, 1, 0), ("Yew", 4.0, 0, 1)}
    a, b = f"{scratch}/a", f"{scratch}/b"
    assert set(spark_rows(csv_folder_differences(spark, a, b, out=f"{scratch}/out"))) == expected
    assert spark.read.option("header", True).csv(f"{scratch}/out").count() == 4
    assert set(spark_rows(csv_folder_differences(spark, b, a))) == {(n, age, y, x) for n, age, x, y in expected}
    assert csv_folder_differences(spark, a, a).count() == 0
    with pytest.raises(ValueError, match="LastName"):
        csv_folder_differences(spark, a, f"{scratch}/c")


def test_age_report_without_ages(spark, scratch, capsys):
    header = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\n"
    put(f"{scratch}/p/1.csv", header + '1,1,3,"Oak, Ms. A",female,,0,0,1,1,,S\n' * 2)
    report = passenger_age_report(spark, f"{scratch}/p").first()
    assert tuple(report) == (1, None, 23.0, None, None, 0, 0)
    assert "survivors: None" in capsys.readouterr().out
