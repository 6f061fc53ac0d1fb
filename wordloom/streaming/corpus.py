"""Structured Streaming forms of the corpus jobs.

Input is a stream of corpus line rows (any micro-batch size, any file layout).  Every job

* drops re-delivered copies by ``line_id``, in whatever order and however late lines
  arrive; only the hourly counts, whose windows close, put a limit on lateness;
* keeps its progress and operator state in ``checkpoint``, so a stopped job resumes at
  the first unfinished micro-batch;
* writes each micro-batch to a folder named after the batch id, so a batch replayed after
  a restart overwrites its own output and nothing is counted twice.

``run_*`` functions start the query, process everything available and return the current
result as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wordloom.functions import tokens as T
from wordloom.operators import cooccurrence as C
from wordloom.operators import frequency as Fq
from wordloom.operators import ranking
from wordloom.operators.sequence import DEFAULT_BUCKET, pairs_between_lines
from wordloom.session import temporary_tables
from wordloom.sources import snapshots

LINE_SCHEMA = (
    "line_id bigint, shard string, file_name string, line_no int, article_id bigint, "
    "text string, exported_at timestamp"
)
LATENESS = "7 days"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_line_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Corpus lines arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def distinct_lines(lines: DataFrame, delay: str | None = None) -> DataFrame:
    """One row per line_id however often it is delivered.

    Without a ``delay`` every id is remembered and no line is too late.  With one, ids are
    forgotten, and late lines dropped, once they lie that far behind the newest export.
    """
    if delay is None:
        return lines.dropDuplicates(["line_id"])
    return lines.withWatermark("exported_at", delay).dropDuplicates(["line_id", "exported_at"])


def run(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; raise if the query failed.

    Ids and totals are remembered on disk (RocksDB), unless the session names another state
    store: Spark's default one holds them all in the executors' memory.
    """
    spark = SparkSession.active()
    chosen = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, chosen or DISK_STATE)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, chosen) if chosen else spark.conf.unset(STATE_STORE)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _batch_sink(root: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        snapshots.write_batch(batch, root, batch_id)

    return sink


def run_updates(aggregate: DataFrame, checkpoint: str, sink: str) -> None:
    """Run a streaming aggregation in update mode, one sink folder per micro-batch."""
    run(aggregate.writeStream.outputMode("update").foreachBatch(_batch_sink(sink)), checkpoint)


# --- token, word and neighbour counts ---------------------------------------------------


def token_count_stream(lines: DataFrame) -> DataFrame:
    return Fq.token_counts(distinct_lines(lines))


def word_count_stream(lines: DataFrame) -> DataFrame:
    return Fq.word_counts(distinct_lines(lines))


def run_token_counts(lines: DataFrame, checkpoint: str, sink: str) -> DataFrame:
    run_updates(token_count_stream(lines), checkpoint, sink)
    return snapshots.latest_per_key(lines.sparkSession, sink, ["token"], "token string, count bigint")


def run_frequent_words(lines: DataFrame, checkpoint: str, sink: str, min_count: int = 1000) -> DataFrame:
    """Running word totals; a word is reported once its total reaches ``min_count``.

    Totals only grow, so rows below the threshold need not be written at all.
    """
    counts = word_count_stream(lines)
    run(
        counts.writeStream.outputMode("update").foreachBatch(
            lambda b, i: snapshots.write_batch(b.where(F.col("count") >= min_count), sink, i)
        ),
        checkpoint,
    )
    return snapshots.latest_per_key(lines.sparkSession, sink, ["token"], "token string, count bigint")


def run_top_words(lines: DataFrame, checkpoint: str, sink: str, k: int = 100) -> DataFrame:
    """Running word totals; the current top k is ranked from the newest total of every word."""
    run_updates(word_count_stream(lines), checkpoint, sink)
    totals = snapshots.latest_per_key(lines.sparkSession, sink, ["token"], "token string, count bigint")
    return ranking.top_k(totals, [F.desc("count"), F.asc("token")], k)


def run_neighbour_counts(lines: DataFrame, checkpoint: str, sink: str) -> DataFrame:
    """Each micro-batch stores the counts of its own new lines; the current counts are their sums.

    There are far more neighbours than lines, so only line ids are remembered between batches.
    """
    new = distinct_lines(lines.select("line_id", "text"))
    run(new.writeStream.foreachBatch(lambda b, i: snapshots.write_batch(C.neighbour_counts(b), sink, i)), checkpoint)
    return snapshots.total_per_key(
        lines.sparkSession, sink, ["token", "neighbour"], "token string, neighbour string, count bigint"
    )


# --- hourly counts with late lines ----------------------------------------------------------


def hourly_token_stream(lines: DataFrame, delay: str = LATENESS) -> DataFrame:
    """Kept tokens per UTC hour of export time; a window is final once the watermark passes."""
    distinct = distinct_lines(lines, delay)
    rows = Fq.token_rows(distinct, lower=True, pattern=T.KEPT_PATTERN, keep=["exported_at"])
    counts = rows.groupBy(F.window("exported_at", "1 hour"), "token").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "token", "count"
    )


def run_hourly_token_counts(lines: DataFrame, checkpoint: str, sink: str, delay: str = LATENESS) -> DataFrame:
    """Append each hour's counts once final; the folder sink's log makes appends exactly-once.

    A window is final when the watermark - ``delay`` behind the newest export time seen -
    passes its end, so windows of the last ``delay`` stay open until later lines arrive.
    """
    stream = hourly_token_stream(lines, delay)
    run(stream.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint)
    return lines.sparkSession.read.schema(
        "window_start timestamp, window_end timestamp, token string, count bigint"
    ).parquet(sink)


# --- running totals table -------------------------------------------------------------------


def merge_totals(totals: DataFrame | None, increments: DataFrame, keys: list[str]) -> DataFrame:
    """New totals: existing keys increased, new keys inserted."""
    if totals is None:
        return increments
    both = totals.unionByName(increments)
    return both.groupBy(*keys).agg(F.sum("count").cast("long").alias("count"))


def upsert_batch_counts(batch: DataFrame, batch_id: int, table: str) -> None:
    """Merge one micro-batch of lines into the totals table as snapshot ``v=batch_id + 1``.

    A replayed batch finds its snapshot complete and does nothing, so each batch is
    applied exactly once.
    """
    spark = batch.sparkSession
    version = batch_id + 1
    if snapshots.complete(spark, snapshots.snapshot_folder(table, version)):
        return
    increments = Fq.token_counts(batch)
    previous = snapshots.latest_snapshot(spark, table, before=version)
    totals = spark.read.parquet(previous[0]) if previous else None
    merged = merge_totals(totals, increments, ["token"])
    merged.write.mode("overwrite").parquet(snapshots.snapshot_folder(table, version))


def run_incremental_word_counts(lines: DataFrame, checkpoint: str, table: str) -> DataFrame:
    distinct = distinct_lines(lines)
    run(distinct.writeStream.foreachBatch(lambda b, i: upsert_batch_counts(b, i, table)), checkpoint)
    latest = snapshots.latest_snapshot(lines.sparkSession, table)
    if latest is None:
        return lines.sparkSession.createDataFrame([], "token string, count bigint")
    return lines.sparkSession.read.parquet(latest[0])


# --- cumulative frequent words as shards complete ----------------------------------------


def _emit_completed(spark: SparkSession, state: str, out: str, min_count: int, final: bool) -> None:
    """Emit every complete shard that has not been emitted yet.

    ``state/counts`` holds per-batch ``(shard, token, count)`` rows; a shard is complete
    once a later shard has started (or the input is exhausted).  ``state/through`` keeps a
    snapshot of the totals through each emitted shard, so an emission adds one shard's
    counts to the previous snapshot instead of re-reading all earlier shards.
    ``state/included`` holds how many words of a shard its emission has counted; if more
    have arrived since, that shard and all after it are emitted again.
    """
    counts_root = f"{state}/counts"
    if not snapshots.versions(spark, counts_root, prefix="batch="):
        return
    counts = snapshots.read_batches(spark, counts_root)
    # One row per shard folder reaches the driver.
    arrived = {r[0]: r[1] for r in counts.groupBy("shard").agg(F.sum("count")).collect()}
    shards = sorted(arrived)
    ready = shards if final else shards[:-1]
    reopened = False
    for number, shard in enumerate(ready, start=1):
        target = f"{out}/through_shard={shard}"
        included = f"{state}/included/shard={shard}"
        if not reopened and snapshots.complete(spark, target) and snapshots.complete(spark, included):
            if spark.read.parquet(included).first()[0] == arrived[shard]:
                continue
        reopened = True
        previous = snapshots.latest_snapshot(spark, f"{state}/through", before=number)
        base = spark.read.parquet(previous[0]) if previous else None
        add = counts.where(F.col("shard") == shard).groupBy("token").agg(F.sum("count").cast("long").alias("count"))
        snapshot = snapshots.snapshot_folder(f"{state}/through", number)
        merge_totals(base, add, ["token"]).write.mode("overwrite").parquet(snapshot)
        spark.read.parquet(snapshot).where(F.col("count") >= min_count).write.mode("overwrite").parquet(target)
        spark.range(1).select(F.lit(arrived[shard]).alias("words")).write.mode("overwrite").parquet(included)


def run_cumulative_frequent_words(
    lines: DataFrame, checkpoint: str, state: str, out: str, min_count: int = 1000
) -> DataFrame:
    """Shards usually arrive in name order; one that goes on later is emitted again.

    Each micro-batch stores its word counts per shard; when a later shard appears, the
    earlier shards are complete and their prefix totals are emitted as
    ``out/through_shard=<shard>``.  The last shard is emitted when the input is exhausted.
    """
    spark = lines.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        snapshots.write_batch(Fq.word_counts(batch, by=["shard"]), f"{state}/counts", batch_id)
        _emit_completed(batch.sparkSession, state, out, min_count, final=False)

    run(distinct_lines(lines).writeStream.foreachBatch(per_batch), checkpoint)
    _emit_completed(spark, state, out, min_count, final=True)
    schema = "token string, count bigint, through_shard string"
    if not snapshots.exists(spark, out):
        return spark.createDataFrame([], schema).select("through_shard", "token", "count")
    return spark.read.schema(schema).parquet(out).select("through_shard", "token", "count")


# --- lines ingested from text files ------------------------------------------------------


def read_text_file_stream(spark: SparkSession, folder_glob: str, files_per_trigger: int = 100) -> DataFrame:
    """New text files under ``folder_glob`` (for example ``root/*``), one line per row."""
    return (
        spark.readStream.option("lineSep", "\n")
        .option("maxFilesPerTrigger", files_per_trigger)
        .text(folder_glob)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("value").alias("text"),
        )
    )


def run_text_folder_ingest(
    spark: SparkSession, folder_glob: str, checkpoint: str, table: str, files_per_trigger: int = 100
) -> DataFrame:
    """Append the lines of every new file to ``table`` with shard, file name and line number.

    A file always lands whole in one micro-batch, so numbering its lines needs only the
    rows of that batch.  The files of a micro-batch are read side by side.
    """
    from wordloom.sources.text_files import number_lines

    def append(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            snapshots.write_batch(number_lines(batch), table, batch_id)

    run(read_text_file_stream(spark, folder_glob, files_per_trigger).writeStream.foreachBatch(append), checkpoint)
    schema = "shard string, file_name string, line_no int, text string"
    return snapshots.read_batches(spark, table, schema).select("shard", "file_name", "line_no", "text")


# --- pairs within files, lines arriving in any order ---------------------------------------

_FILE = ["shard", "file_name"]
_PAIR_OUTPUT = "first_token string, second_token string, shard string, file_name string, line_id bigint, count bigint"


def pair_contributions(lines: DataFrame) -> DataFrame:
    """What new lines add to the pair counts, whenever they arrive.

    The pairs inside lines come counted, without a ``line_id``.  Each line with tokens also
    gives one row with its place and its first and last token, as the lines before and
    after it may arrive later.  Both come from one pass over the ``tokens`` of the lines.
    """
    tokens, size = F.col("tokens"), F.size("tokens")
    nowhere = [F.lit(None).cast(kind).alias(name) for name, kind in (("shard", "string"), ("file_name", "string"), ("line_id", "long"))]
    row = lambda first, second, place: F.struct(first.alias("first_token"), second.alias("second_token"), *place)
    pairs = F.transform(
        F.arrays_zip(F.slice(tokens, 1, size - 1).alias("a"), F.slice(tokens, 2, size - 1).alias("b")),
        lambda pair: row(pair["a"], pair["b"], nowhere),
    )
    ends = F.array(row(F.get(tokens, F.lit(0)), F.get(tokens, size - 1), [F.col(c) for c in (*_FILE, "line_id")]))
    rows = lines.where(size > 0).select(F.inline(F.concat(pairs, ends)))
    return rows.groupBy("first_token", "second_token", *_FILE, "line_id").agg(F.count(F.lit(1)).alias("count"))


def current_file_pair_counts(spark: SparkSession, sink: str, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Pair counts within files: the pairs inside lines so far, and those between the lines that are there."""
    rows = snapshots.read_batches(spark, sink, _PAIR_OUTPUT)
    inside = rows.where("line_id is null").select("first_token", "second_token", "count")
    ends = rows.where("line_id is not null").select(
        *_FILE, "line_id", F.col("first_token").alias("_first"), F.col("second_token").alias("_last")
    )
    across = pairs_between_lines(ends, "line_id", _FILE, bucket_size).withColumn("count", F.lit(1).cast("long"))
    return inside.unionByName(across).groupBy("first_token", "second_token").agg(
        F.sum("count").cast("long").alias("count")
    )


def run_pair_counts(lines: DataFrame, checkpoint: str, sink: str) -> DataFrame:
    """Each micro-batch stores what its own new lines add; only their ids are remembered."""
    kept = C._line_tokens(lower=True, pattern=T.KEPT_PATTERN)
    new = lines.select(*_FILE, "line_id", kept.alias("tokens")).dropDuplicates([*_FILE, "line_id"])
    run(new.writeStream.foreachBatch(lambda b, i: snapshots.write_batch(pair_contributions(b), sink, i)), checkpoint)
    return current_file_pair_counts(lines.sparkSession, sink)
