"""Versioned table folders: append-only batch outputs and whole-table snapshots.

Structured Streaming may re-run the last micro-batch after a restart, with the same batch
id and the same rows.  Writing each batch to a folder named after its id (replacing a
half-written one) therefore makes every sink here idempotent: a replayed batch rewrites
exactly what it wrote before.

* ``<root>/batch=<id>`` - rows emitted by one micro-batch (update-mode aggregates);
  :func:`latest_per_key` reads the newest row of every key, :func:`total_per_key` adds up
  batches that hold only their own counts.
* ``<root>/v=<n>`` - complete snapshots of a table; :func:`latest_snapshot` finds the
  newest complete one (a ``_SUCCESS`` marker is written last).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def snapshot_folder(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def versions(spark: SparkSession, root: str, prefix: str = "v=") -> list[int]:
    """Complete versions under ``root`` (folders ``<prefix><n>`` holding ``_SUCCESS``)."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(prefix) and complete(spark, status.getPath().toString()):
            out.append(int(name[len(prefix):]))
    return sorted(out)


def latest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> tuple[str, int] | None:
    """The newest complete snapshot (optionally with version below ``before``)."""
    vs = [v for v in versions(spark, root) if before is None or v < before]
    return (snapshot_folder(root, vs[-1]), vs[-1]) if vs else None


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All batch outputs under ``root`` with their ``batch`` column; empty if none yet."""
    if not versions(spark, root, prefix="batch="):
        if schema is None:
            raise FileNotFoundError(f"no batch output under {root}")
        return spark.createDataFrame([], f"{schema}, batch long")
    return spark.read.parquet(root)


def latest_per_key(spark: SparkSession, root: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The row of every key from the newest batch that emitted it (batch column dropped)."""
    rows = read_batches(spark, root, schema)
    cols = [c for c in rows.columns if c not in (*keys, "batch")]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def total_per_key(spark: SparkSession, root: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The sum of every key's ``count`` over all batches."""
    return read_batches(spark, root, schema).groupBy(*keys).agg(F.sum("count").cast("long").alias("count"))
