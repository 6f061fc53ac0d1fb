"""Corpora kept as text files: one folder per shard, one file per part, one line per record.

:func:`write_corpus_files` exports a line table as ``<root>/<shard>/<file_name>`` text files
(UTF-8, lines in ``line_no`` order, each ended by a line feed).  :func:`read_corpus_files`
reads one or more shard folders back as ordered lines.

Reading restores each line's position from the file itself, independent of how files are
split into tasks: the scan counts the lines as it reads them and records every line's file
and the byte offset of its split (``_metadata.file_block_start``); a split's first line
number follows from the number of lines in the earlier splits of the file.
Only line feeds end lines, so a carriage return inside a line survives.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.ranking import with_position
from wordloom.operators.sequence import prefix_sum
from wordloom.session import materialize

LINE_SEP = "\n"
BROADCAST_SPLITS = 4_000_000  # 64 MB


def write_corpus_files(lines: DataFrame, out: str, text: str = "text") -> list[str]:
    """Write ``(shard, file_name, line_no, text)`` as ``out/<shard>/<file_name>`` files.

    Each file is written by one task (rows are clustered by file and sorted by line
    number), into a staging folder below ``out`` that is renamed into place and removed.
    Null text becomes an empty line.  Returns the paths written.
    """
    staging = f"{out.rstrip('/')}/_staging-{uuid.uuid4().hex[:8]}"
    (
        lines.select("shard", "file_name", "line_no", F.coalesce(F.col(text), F.lit("")).alias("value"))
        .repartition("shard", "file_name")
        .sortWithinPartitions("shard", "file_name", "line_no")
        .drop("line_no")
        .write.option("lineSep", LINE_SEP)
        .partitionBy("shard", "file_name")
        .text(staging)
    )
    spark = lines.sparkSession
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    stage_path = jvm.org.apache.hadoop.fs.Path(staging)
    fs = stage_path.getFileSystem(conf)
    written = []
    for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{staging}/shard=*/file_name=*/part-*")) or []:
        part = status.getPath()
        # Partition folders escape characters such as ":" and "%" in their names.
        file_name = unquote(part.getParent().getName().split("=", 1)[1])
        shard = unquote(part.getParent().getParent().getName().split("=", 1)[1])
        target = jvm.org.apache.hadoop.fs.Path(f"{out.rstrip('/')}/{shard}/{file_name}")
        fs.mkdirs(target.getParent())
        if not fs.rename(part, target):
            raise OSError(f"could not move {part} to {target}")
        written.append(target.toString())
    fs.delete(stage_path, True)
    return written


def _kept_in_order(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The scanned lines with `_seq`, which rises by 1 from line to line of a split, and one row per split.

    Must be applied to rows straight from a text scan, which reads each split in order.
    The lines are stored once: a second scan could cut the files into other splits.
    """
    kept = materialize(scanned.withColumn("_seq", F.monotonically_increasing_id()), "text-lines")
    return kept, kept.groupBy("_path", "_block").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))


def _numbered(kept: DataFrame, splits: DataFrame, number: str) -> DataFrame:
    """Add `number`, counted from 1: a line's place in its split after the `_before` lines of earlier ones.

    Splits are matched by a hash of their place, so the side that is sent to every task has
    16 bytes a split, and no text is shuffled.
    """
    place = F.xxhash64("_path", "_block").alias("_split")
    starts = materialize(splits.select(place, (F.col("_before") - F.col("_first") + 1).alias("_offset")), "text-splits")
    side = F.broadcast(starts) if starts.count() <= BROADCAST_SPLITS else starts
    return kept.withColumn("_split", place).join(side, "_split").withColumn(number, F.col("_seq") + F.col("_offset"))


def number_lines(scanned: DataFrame) -> DataFrame:
    """``(shard, file_name, line_no, text)`` from scanned rows ``(_path, _block, text)``.

    Must be applied to rows straight from a text scan.
    """
    kept, splits = _kept_in_order(scanned)
    splits = prefix_sum(splits, "_n", "_block", ["_path"], out_col="_before", bucket_size=1 << 40)
    return _numbered(kept, splits, "line_no").select(
        F.substring_index(F.substring_index("_path", "/", -2), "/", 1).alias("shard"),
        F.substring_index("_path", "/", -1).alias("file_name"),
        F.col("line_no").cast("int"),
        "text",
    )


def _scan(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    raw = spark.read.option("lineSep", LINE_SEP).text(paths if isinstance(paths, str) else list(paths))
    # File paths come URL-encoded, except for plus signs, which decoding would turn into spaces.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return raw.select(path.alias("_path"), F.col("_metadata.file_block_start").alias("_block"), F.col("value").alias("text"))


def read_corpus_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Read shard folders written by :func:`write_corpus_files` as ordered lines.

    ``paths`` may name several shard folders.  Returns ``(shard, file_name, line_no, text)``
    with 1-based line numbers per file; shard and file name come from the path.
    """
    return number_lines(_scan(spark, paths))


def read_ordered_lines(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """``(line_id, text)`` of all text files in one folder or several, numbered from 1.

    Lines are in the order of their files' paths, then of their place in the file, so jobs
    that need the corpus order can run on folders of text.  One row per input split is
    sorted; the text stays where it was read.
    """
    kept, splits = _kept_in_order(_scan(spark, paths))
    splits = prefix_sum(with_position(splits, [F.asc("_path"), F.asc("_block")]), "_n", "position", out_col="_before")
    return _numbered(kept, splits, "line_id").select("line_id", "text")


def shard_folders(root: str, shards: Sequence[str]) -> list[str]:
    return [f"{root.rstrip('/')}/{s}" for s in shards]
