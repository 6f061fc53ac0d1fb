"""Bounded-memory frequency estimates: Misra-Gries summaries merged across tasks.

Each task condenses its share of the key stream into at most ``capacity`` counters.  Keys
arrive in Arrow batches; every batch is counted exactly (vectorised), added to the
counters, and when more than ``capacity`` counters exist the ``capacity + 1``-th largest
value is subtracted from all of them and non-positive counters are dropped.  The summaries
of all tasks are then added key by key - a shuffle of at most ``capacity`` rows per task.

Every estimate is a lower bound of the true count and falls short of it by at most
``N / (capacity + 1)``, where ``N`` is the number of keys in the stream (the summaries are
mergeable: Agarwal et al., "Mergeable Summaries", PODS 2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators import ranking

SUMMARY_SCHEMA = "key string, count long, total long"


def _prune(counters: pd.Series, capacity: int) -> pd.Series:
    if len(counters) <= capacity:
        return counters
    cut = counters.nlargest(capacity + 1).iloc[-1]
    counters = counters - cut
    return counters[counters > 0]


def _summarise(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            keys = batch["key"].dropna()
            total += len(keys)
            if keys.empty:
                continue
            counters = counters.add(keys.value_counts(), fill_value=0).astype("int64")
            counters = _prune(counters, capacity)
        out = pd.DataFrame({"key": counters.index.astype(object), "count": counters.values.astype("int64")})
        out["total"] = 0
        # One extra row carries the number of keys this task saw.
        yield pd.concat([out, pd.DataFrame({"key": [None], "count": [0], "total": [total]})], ignore_index=True)

    return summarise


def heavy_hitters(keys: DataFrame, key: str = "key", capacity: int = 2000) -> DataFrame:
    """``(key, estimated_count, total)``: merged Misra-Gries counters of the ``key`` column.

    ``total`` (the same on every row) is the number of non-null keys in the stream, so
    callers can state error bounds: ``estimated_count >= true - total / (capacity + 1)``.
    """
    summaries = keys.select(F.col(key).cast("string").alias("key")).mapInPandas(_summarise(capacity), SUMMARY_SCHEMA)
    merged = summaries.groupBy("key").agg(F.sum("count").alias("estimated_count"), F.sum("total").alias("_t"))
    total = merged.where(F.col("key").isNull()).agg(F.sum("_t")).scalar()
    return merged.where(F.col("key").isNotNull()).select(
        "key", F.col("estimated_count").cast("long").alias("estimated_count"), total.cast("long").alias("total")
    )


def approx_top(keys: DataFrame, k: int = 100, key: str = "key", capacity: int = 2000) -> DataFrame:
    """The ``k`` keys with the largest estimates, ranked; ties by key ascending."""
    est = heavy_hitters(keys, key, capacity).drop("total")
    return ranking.top_k(est, [F.desc("estimated_count"), F.asc("key")], k)


def approx_at_least(keys: DataFrame, min_count: int, key: str = "key", capacity: int = 2000) -> DataFrame:
    """Keys whose count may reach ``min_count``: estimate >= min_count - total/(capacity+1).

    Every key with a true count of at least ``min_count`` is returned; a returned key's true
    count is at least ``min_count - total / (capacity + 1)``.
    """
    est = heavy_hitters(keys, key, capacity)
    slack = F.col("total") / F.lit(capacity + 1)
    return est.where(F.col("estimated_count") >= F.lit(min_count) - slack).drop("total")
