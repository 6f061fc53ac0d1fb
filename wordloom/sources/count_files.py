"""Count files: text lines of ``key<whitespace>count`` as earlier count runs wrote them.

A line is split on runs of ASCII whitespace, dropping trailing empty fields but keeping a
leading one.  It is valid when it has exactly two fields and the second is an optional
sign and ASCII digits whose value fits in 64 bits.  Invalid lines are never fatal: they
are set aside with their raw value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions import tokens as T

COUNT_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_counts(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``key``, ``count`` and ``valid`` columns parsed from the raw line ``value``."""
    fields = T.whitespace_tokens(F.col(value))
    parsed = df.withColumn("_fields", fields)
    second = F.get(F.col("_fields"), F.lit(1))
    number = F.when(second.rlike(COUNT_PATTERN), second.try_cast("long"))
    parsed = parsed.withColumn("count", F.when(F.size("_fields") == 2, number))
    return parsed.select(
        *df.columns,
        F.when(F.col("count").isNotNull(), F.get(F.col("_fields"), F.lit(0))).alias("key"),
        "count",
        F.col("count").isNotNull().alias("valid"),
    )


def valid_counts(df: DataFrame, value: str = "value") -> DataFrame:
    return parse_counts(df, value).where(F.col("valid")).drop("valid")


def quarantine(df: DataFrame, value: str = "value") -> DataFrame:
    """The invalid lines with all their columns and the raw value."""
    return parse_counts(df, value).where(~F.col("valid")).drop("key", "count", "valid")


def read_count_folder(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more folders of count files as parsed lines (``key``, ``count``, ``valid``)."""
    return parse_counts(spark.read.text(list(paths)))
