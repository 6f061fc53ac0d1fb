"""Rankings: top-k, tail-k, per-group top-k and gap-free positions over a total order.

Top-k is a ``limit`` over an ordering, which Spark plans as ``TakeOrderedAndProject``:
every task keeps its own best k rows and only those reach the final merge.

Full rankings (a position for every row) avoid ``row_number()`` over an unpartitioned
window, which would sort the whole table in one task.  Instead the table is range
partitioned and sorted by the ordering, each row receives ``monotonically_increasing_id``
(whose high bits are the partition index and low bits the row's index inside it), the
result is written once so both passes see the same rows, and each partition's start
offset comes from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.session import materialize

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank_col`` (int)."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def tail_k(df: DataFrame, order: Sequence[Column], reverse: Sequence[Column], k: int, pos_col: str = "position") -> DataFrame:
    """The last ``k`` rows of ``order``, numbered 1..k in ``order``.

    ``reverse`` must be the exact reverse of ``order``; the last k rows are the first k of
    the reverse order, which is again a ``TakeOrderedAndProject``.
    """
    last = df.orderBy(*reverse).limit(k)
    return last.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, ranked 1..k.

    ``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit`` before the
    shuffle, so each map task forwards at most k rows per group and a dominant group
    does not flood one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def with_position(df: DataFrame, order: Sequence[Column], pos_col: str = "position") -> DataFrame:
    """Number all rows 1, 2, 3 ... in ``order`` without a single-partition window.

    The order must be total (break ties with the remaining key columns) for positions to
    be reproducible.  The sorted table is written once below the session's checkpoint
    folder, so the sort runs once and both passes read the same rows.
    """
    cols = df.columns
    sorted_ = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_ = materialize(sorted_, "positions")
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    sizes = sorted_.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sorted table: a bounded table, safe to broadcast.
    starts = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
    )
    out = sorted_.withColumn("_part", part).join(F.broadcast(starts), on="_part", how="inner")
    position = (F.col("_start") + F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK)) + F.lit(1)).cast("long")
    return out.select(*cols, position.alias(pos_col))


def with_position_per_group(
    df: DataFrame, group_col: str, order: Sequence[Column], pos_col: str = "position"
) -> DataFrame:
    """Positions 1..n inside each group, from one global numbering in (group, order)."""
    numbered = with_position(df, [F.col(group_col).asc_nulls_first(), *order], pos_col="_global")
    starts = numbered.groupBy(group_col).agg(F.min("_global").alias("_first"))
    return (
        numbered.join(starts, on=group_col, how="inner")
        .withColumn(pos_col, (F.col("_global") - F.col("_first") + F.lit(1)).cast("long"))
        .drop("_global", "_first")
    )
