"""Jobs over the text output of earlier count runs (``run``, ``part_file``, ``line_no``, ``value``).

Lines are parsed by :mod:`wordloom.sources.count_files`; malformed lines are set aside,
never fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.operators import ranking
from wordloom.sources import count_files


def parse_count_lines(lines: DataFrame) -> DataFrame:
    return count_files.valid_counts(lines).select("run", "part_file", "line_no", "key", "count")


def count_line_quarantine(lines: DataFrame) -> DataFrame:
    return count_files.quarantine(lines).select("run", "part_file", "line_no", "value")


def count_file_sort(parsed: DataFrame) -> DataFrame:
    """Valid lines of each run by count ascending, ties by key descending, positioned per run."""
    ranked = ranking.with_position_per_group(
        parsed.select("run", "key", "count"), "run", [F.asc("count"), F.desc("key")]
    )
    return ranked.select("run", "key", "count", "position")


def merged_run_counts(parsed: DataFrame) -> DataFrame:
    """One total per (run, key) over all part files; a total beyond 64 bits becomes null."""
    return merged_run_totals(parsed).drop("total")


def merged_run_totals(parsed: DataFrame) -> DataFrame:
    """One exact ``total`` per (run, key), and ``count``, the same in 64 bits or null.

    Partial sums have 38 digits, so only a final total can be too large for ``count``.
    """
    totals = parsed.groupBy("run", "key").agg(F.sum(F.col("count").cast("decimal(28,0)")).cast("decimal(38,0)").alias("total"))
    return totals.withColumn("count", F.expr("try_cast(total AS bigint)"))


def count_run_differences(merged: DataFrame) -> DataFrame:
    """Keys whose total changed between a run and the run before it (by name), or that
    exist in only one of the two."""
    runs = merged.select("run").distinct()
    # One row per run: the single-partition window sees only the run list.
    order = runs.select("run", F.lag("run").over(Window.orderBy("run")).alias("previous_run"))
    cur = merged.join(order.where(F.col("previous_run").isNotNull()), on="run", how="inner")
    nxt = order.where(F.col("previous_run").isNotNull()).select(
        F.col("previous_run").alias("_prun"), F.col("run").alias("_next")
    )
    prev = merged.join(nxt, merged["run"] == nxt["_prun"], "inner").select(
        F.col("_next").alias("run"), F.col("_prun").alias("previous_run"), "key", F.col("count").alias("previous_count"), F.lit(True).alias("_before")
    )
    joined = cur.withColumn("_now", F.lit(True)).join(prev, on=["run", "previous_run", "key"], how="full_outer")
    # A total beyond 64 bits is null, so a missing side is told by its own mark.
    changed = ~F.col("count").eqNullSafe(F.col("previous_count")) | F.col("_now").isNull() | F.col("_before").isNull()
    return joined.where(changed).select(
        "run", "previous_run", "key", "previous_count", "count"
    )
