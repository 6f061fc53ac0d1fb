"""Reconciliation of two keyed lists (passenger lists A and B by last name).

Each side keeps its first row per key (smallest ``order_by``), the sides are aligned with a
null-safe full outer join, and the differences are reported.  Null keys align with each
other, as a missing name on both sides is the same missing name.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """The row with the smallest ``order_by`` of every key (null keys form one group)."""
    cols = [c for c in df.columns if c != key]
    first = df.groupBy(key).agg(F.min_by(F.struct(*cols), F.col(order_by)).alias("_r"))
    return first.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def require_column(df: DataFrame, column: str, side: str) -> None:
    if column not in df.columns:
        raise ValueError(f"side {side} has no column {column!r}; its columns are {df.columns}")


def align(a: DataFrame, b: DataFrame, key: str = "LastName", order_by: str = "row_no") -> DataFrame:
    """``(key, a_*, b_*)``: one row per key found on either side."""
    require_column(a, key, "A")
    require_column(b, key, "B")
    fa, fb = first_per_key(a, key, order_by), first_per_key(b, key, order_by)
    fa = fa.select(F.col(key).alias("_ka"), *[F.col(c).alias(f"a_{c}") for c in fa.columns if c != key])
    fb = fb.select(F.col(key).alias("_kb"), *[F.col(c).alias(f"b_{c}") for c in fb.columns if c != key])
    joined = fa.join(fb, fa["_ka"].eqNullSafe(fb["_kb"]), "full_outer")
    return joined.select(F.coalesce("_ka", "_kb").alias(key), *[c for c in joined.columns if c not in ("_ka", "_kb")])


def missing_value_rows(a: DataFrame, b: DataFrame, key: str = "LastName", order_by: str = "row_no") -> DataFrame:
    """Aligned keys where any value of either side is null (values are never compared)."""
    aligned = align(a, b, key, order_by)
    values = [c for c in aligned.columns if c != key]
    return aligned.where(reduce(or_, [F.col(c).isNull() for c in values]))


def value_differences(
    a: DataFrame, b: DataFrame, key: str = "LastName", order_by: str = "row_no", value: str = "Age"
) -> DataFrame:
    """Keys on one side only (``only_a``/``only_b``) or whose values differ (``changed``).

    Two null values are equal; a null and a number differ.
    """
    aligned = align(a, b, key, order_by)
    ka, kb = F.col(f"a_{order_by}"), F.col(f"b_{order_by}")
    va, vb = F.col(f"a_{value}"), F.col(f"b_{value}")
    status = F.when(ka.isNull(), F.lit("only_b")).when(kb.isNull(), F.lit("only_a")).otherwise(F.lit("changed"))
    return aligned.where(ka.isNull() | kb.isNull() | ~va.eqNullSafe(vb)).select(
        key, va.alias(f"a_{value}"), vb.alias(f"b_{value}"), status.alias("status")
    )


def split_sides(lists: DataFrame, source: str = "source") -> tuple[DataFrame, DataFrame]:
    a = lists.where(F.col(source) == "A").drop(source)
    b = lists.where(F.col(source) == "B").drop(source)
    return a, b


def row_count_differences(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows that do not occur equally often in ``a`` and ``b``, with how often they do.

    Both sides have the same columns; nulls equal nulls.  Rows are counted before the
    shuffle, so one that is repeated very often is no burden.
    """
    tagged = a.withColumn("_a", F.lit(1)).unionByName(b.withColumn("_a", F.lit(0)))
    counts = tagged.groupBy(*a.columns).agg(F.sum("_a").alias("a_rows"), F.sum(1 - F.col("_a")).alias("b_rows"))
    return counts.where(F.col("a_rows") != F.col("b_rows"))
