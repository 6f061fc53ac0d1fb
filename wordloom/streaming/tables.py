"""Structured Streaming forms of the passenger and article jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import articles as A
from wordloom.operators import passengers as Px
from wordloom.sources import snapshots
from wordloom.streaming.corpus import run, run_updates

ARTICLE_SCHEMA = (
    "article_id bigint, title string, url string, shard string, file_name string, category string, "
    "is_redirect boolean, revised_at timestamp, exported_at timestamp"
)


def read_stream(spark: SparkSession, folder: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def survivor_age_mean_stream(passengers: DataFrame) -> DataFrame:
    """Running cohort means over distinct passengers.

    Passenger rows carry no event time, so the de-duplication keeps one state entry per
    PassengerId seen (a key, not the row).
    """
    return Px.survivor_age_means(passengers.dropDuplicates(["PassengerId"]))


def run_survivor_age_means(passengers: DataFrame, checkpoint: str, sink: str) -> DataFrame:
    run_updates(survivor_age_mean_stream(passengers), checkpoint, sink)
    rows = snapshots.read_batches(
        passengers.sparkSession, sink, "avg_age_survivors double, avg_age_non_survivors double"
    )
    latest = rows.agg(F.max_by(F.struct("avg_age_survivors", "avg_age_non_survivors"), F.col("batch")).alias("r"))
    return latest.select("r.avg_age_survivors", "r.avg_age_non_survivors")


def upsert_articles(batch: DataFrame, batch_id: int, index: str) -> None:
    """Merge one micro-batch into the article index as snapshot ``v=batch_id + 1``.

    A row replaces the stored one only when its revision is later, so the result does not
    depend on arrival order; a replayed batch finds its snapshot complete and is skipped.
    """
    spark = batch.sparkSession
    version = batch_id + 1
    if snapshots.complete(spark, snapshots.snapshot_folder(index, version)):
        return
    previous = snapshots.latest_snapshot(spark, index, before=version)
    incoming = A.latest_revisions(batch)
    merged = A.merge_latest(spark.read.parquet(previous[0]), incoming) if previous else incoming
    merged.write.mode("overwrite").parquet(snapshots.snapshot_folder(index, version))


def run_article_index(articles: DataFrame, checkpoint: str, index: str) -> DataFrame:
    run(articles.writeStream.foreachBatch(lambda b, i: upsert_articles(b, i, index)), checkpoint)
    spark = articles.sparkSession
    latest = snapshots.latest_snapshot(spark, index)
    if latest is None:
        return spark.createDataFrame([], ARTICLE_SCHEMA)
    return spark.read.parquet(latest[0])


__all__ = ["ARTICLE_SCHEMA", "read_stream", "run_article_index", "run_survivor_age_means"]
