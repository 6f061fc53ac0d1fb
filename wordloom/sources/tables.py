"""Parquet table access and the de-duplication every corpus and passenger job starts from."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(table_path(folder, name))


def distinct_by(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Keep one row per key.

    Only valid where rows that share the key are identical copies (a re-delivered line,
    a passenger listed twice), so which copy survives does not matter.  Spark drops the
    copies inside every input split before the shuffle (a partial aggregation), so even a
    line delivered billions of times sends at most one copy per task to one reducer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    # max() of identical copies is the copy itself; unlike first() it is deterministic,
    # so Spark may reuse this shuffle for every branch of a plan that reads it.
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in others]).select(*df.columns)


def corpus_lines(
    spark: SparkSession,
    folder: str,
    shards: Iterable[str] | None = None,
    columns: Iterable[str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """The corpus line table, one row per ``line_id``.

    ``shards`` restricts the read to some shard folders; the predicate reaches the Parquet
    scan as a pushed filter.  ``columns`` prunes the read schema (``line_id`` is always
    read, because de-duplication needs it).  Pass ``dedupe=False`` for a table that is
    already clean, such as the output of the cleaning job.
    """
    df = read_table(spark, folder, "corpus_lines")
    if shards is not None:
        df = df.where(F.col("shard").isin(list(shards)))
    if columns is not None:
        cols = list(dict.fromkeys(["line_id", *columns]))
        df = df.select(*cols)
    return distinct_by(df, "line_id") if dedupe else df


def passengers(spark: SparkSession, folder: str, columns: Iterable[str] | None = None) -> DataFrame:
    """The passenger manifest, one row per ``PassengerId`` (repeated rows are copies)."""
    df = read_table(spark, folder, "passengers")
    if columns is not None:
        df = df.select(*dict.fromkeys(["PassengerId", *columns]))
    return distinct_by(df, "PassengerId")


def articles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "articles")


def passenger_lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "passenger_lists")


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "count_lines")
