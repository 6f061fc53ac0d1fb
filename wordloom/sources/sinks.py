"""Writers for the delivery formats of the jobs, and read-back helpers.

* ``key<TAB>count`` text lines (count files),
* ``(key,count)`` tuple lines,
* CSV with a header.

Output is written by all tasks in parallel.  A single sorted file is opt-in through
``single_file_order``: tasks sort and write one range of the rows each, and the ranges are
then joined into one file in order.  A result takes the place of an earlier one only when
it is complete.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.session import materialize, temporary_tables, work_folder
from wordloom.sources import count_files
from wordloom.sources.folders import join_parts, new_folder, remove


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def deliver(
    spark: SparkSession, name: str, out: str | None, compute: Callable[[str], DataFrame], write: Callable[[DataFrame, str], None]
) -> DataFrame:
    """Compute a job's rows once, write them to ``out`` in their delivery format and return them.

    Without ``out`` a fresh work folder named after the job is used.  ``compute`` is given
    the folder too, for intermediate files that belong to the delivery.  Tables stored on
    the way are removed, also after a failure; the rows themselves stay stored.
    """
    target = out or work_folder(spark, f"{name}-delivery")
    with temporary_tables(spark) as stored:
        result = materialize(compute(target), name)
        rows = stored[-1]
        write(result, target)
        stored.remove(rows)
    return result


def _write_text(lines: DataFrame, out: str, single_file_order: Sequence[str] | None, replace: bool) -> None:
    spark = lines.sparkSession
    with new_folder(spark, out, replace) as target:
        if single_file_order:
            lines.orderBy(*single_file_order).select("value").write.text(f"{target}/_parts")
            join_parts(spark, f"{target}/_parts", f"{target}/part-00000.txt")
            remove(spark, f"{target}/_parts")
        else:
            lines.select("value").write.text(target)


def write_key_count(
    df: DataFrame,
    key: Column | str,
    count: Column | str,
    out: str,
    single_file_order: Sequence[str] | None = None,
    replace: bool = True,
) -> None:
    """Write ``key<TAB>count`` lines to the folder ``out`` (replacing it by default)."""
    order = list(single_file_order or [])
    lines = df.select(*order, F.concat_ws("\t", _c(key), _c(count).cast("string")).alias("value"))
    _write_text(lines, out, order, replace)


def write_tuples(
    df: DataFrame,
    key: Column | str,
    count: Column | str,
    out: str,
    single_file_order: Sequence[str] | None = None,
    replace: bool = True,
) -> None:
    """Write ``(key,count)`` lines to the folder ``out``."""
    order = list(single_file_order or [])
    lines = df.select(*order, F.format_string("(%s,%d)", _c(key), _c(count)).alias("value"))
    _write_text(lines, out, order, replace)


def write_lines(df: DataFrame, value: Column | str, out: str, replace: bool = True) -> None:
    _write_text(df.select(_c(value).alias("value")), out, None, replace)


def round_trip_key_count(df: DataFrame, key: str, count: str, folder: str) -> DataFrame:
    """Write ``key<TAB>count`` lines to ``folder`` and read them back through the count parser."""
    write_key_count(df, key, count, folder)
    parsed = count_files.read_count_folder(df.sparkSession, folder)
    return parsed.where(F.col("valid")).select(F.col("key").alias(key), F.col("count").alias(count))


def write_csv(
    df: DataFrame, out: str, escape: str = '"', replace: bool = True, single_file: bool = False, order: str | None = None
) -> None:
    """CSV with a header.  Quotes are doubled inside quoted fields (``escape='"'``); pass
    ``escape='\\\\'`` for backslash escaping.  Leading and trailing spaces are kept.
    ``order`` sorts the rows of each file, or of the one file, by that column and then by
    the others."""
    spark, by = df.sparkSession, [order, *[c for c in df.columns if c != order]] if order else []
    options = {"escape": escape, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    with new_folder(spark, out, replace) as target:
        if single_file:
            (df.orderBy(*by) if by else df).write.options(header=False, **options).csv(f"{target}/_parts")
            names = io.StringIO()
            csv.writer(names, lineterminator="\n").writerow(df.columns)
            join_parts(spark, f"{target}/_parts", f"{target}/part-00000.csv", names.getvalue())
            remove(spark, f"{target}/_parts")
        else:
            (df.sortWithinPartitions(*by) if by else df).write.options(header=True, **options).csv(target)
