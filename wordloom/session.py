"""Session helpers: a local session for tests and benchmarks, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from wordloom.sources.folders import remove


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "wordloom") -> SparkSession:
    """A local session configured the way the library expects a cluster session to be.

    On a cluster the session comes from the platform; only the settings below matter:
    adaptive execution (coalescing, skew-join splitting), UTC time and Arrow transfer.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or already set on the context).

    Jobs that cut lineage or stage intermediate tables write below this folder, which on
    a cluster must be shared storage visible to every executor.  Only a local-mode
    session, where driver and executors share one machine, falls back to a fresh
    temporary folder; a cluster session without the setting is an error.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    conf = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder for checkpoints and staged tables"
            )
        conf = tempfile.mkdtemp(prefix="wordloom-checkpoints-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is configured."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        conf = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(conf or fallback)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


_stored: ContextVar[list[str] | None] = ContextVar("stored", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Remove the tables that :func:`materialize` stores inside the block when it ends, also by an error.

    Yields the list of their folders; one taken from the list stays.  What was built on the
    others can no longer be read, so write the result inside the block.
    """
    folders: list[str] = []
    token = _stored.set(folders)
    try:
        yield folders
    finally:
        _stored.reset(token)
        for folder in folders:
            remove(spark, folder)


@contextmanager
def small_tasks(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Plan the shuffles run inside the block with at least so many partitions, of 8 MB at most where they are merged.

    For steps that need many times the memory of their input.
    """
    shuffled, merged = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {key: spark.conf.get(key, None) for key in (shuffled, merged)}
    spark.conf.set(shuffled, str(max(partitions, int(spark.conf.get(shuffled)))))
    spark.conf.set(merged, "8m")
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def materialize(df, name: str):
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Cuts the lineage after one computation of ``df`` (a reliable checkpoint of an
    uncached plan computes it twice: once for the action, once for the write).  Inside
    :func:`temporary_tables` the folder is removed with the block; otherwise it is left for
    the checkpoint folder's own retention.
    """
    path = work_folder(df.sparkSession, name)
    if (stored := _stored.get()) is not None:
        stored.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)  # the schema is known, so no job has to find it
