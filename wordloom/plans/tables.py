"""End-to-end jobs over the passenger tables, the count-run lines and the article index.

Each job takes ``(spark, folder)`` plus keyword parameters and returns a lazy DataFrame.
Jobs that must deliver files write below ``out``; when it is not given they use a fresh
folder below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import articles as A
from wordloom.operators import counts as K
from wordloom.operators import passengers as Px
from wordloom.operators import reconcile as R
from wordloom.plans import corpus as P
from wordloom.session import materialize, work_folder
from wordloom.sources import count_files, csv_tables, sinks, snapshots, tables, text_files
from wordloom.sources.folders import new_folder


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or work_folder(spark, name)


# --- passengers -----------------------------------------------------------------------


def _passengers(spark: SparkSession, folder: str, columns: list[str], csv: str | None = None) -> DataFrame:
    """Passengers from the table folder, or from a CSV file or folder with a header."""
    if csv is None:
        return tables.passengers(spark, folder, columns)
    df = csv_tables.read_passenger_csv(spark, csv).select("PassengerId", *columns)
    return tables.distinct_by(df, "PassengerId")


def _age_csv(result: DataFrame, out: str) -> None:
    sinks.write_csv(result, out, single_file=True, order="LastName")


def above_mean_ages(spark: SparkSession, folder: str, out: str | None = None, csv: str | None = None) -> DataFrame:
    """Passengers older than the mean age, by last name; delivered as one CSV file."""
    compute = lambda _: Px.above_mean(_passengers(spark, folder, ["Name", "Age"], csv))
    return sinks.deliver(spark, "above-mean-ages", out, compute, _age_csv).orderBy("LastName")


def above_mean_ages_sql(
    spark: SparkSession, folder: str, out: str | None = None, csv: str | None = None
) -> DataFrame:
    """The rows of :func:`above_mean_ages` through SQL over views; delivered as one CSV file."""
    compute = lambda _: Px.above_mean_sql(spark, _passengers(spark, folder, ["Name", "Age"], csv))
    return sinks.deliver(spark, "above-mean-ages-sql", out, compute, _age_csv).orderBy("LastName")


def above_imputed_mean(
    spark: SparkSession, folder: str, fill: float = 23.0, out: str | None = None, csv: str | None = None
) -> DataFrame:
    """Passengers older than a mean in which missing ages count as ``fill``; delivered as CSV."""
    compute = lambda _: Px.above_imputed_mean(spark, _passengers(spark, folder, ["Name", "Age"], csv), fill)
    return sinks.deliver(spark, "above-imputed-mean", out, compute, sinks.write_csv)


def imputed_age_mean(spark: SparkSession, folder: str, fill: float = 23.0) -> DataFrame:
    return Px.imputed_age_mean(tables.passengers(spark, folder, ["Age"]), fill)


def imputed_age_mean_by_class(spark: SparkSession, folder: str, fill: float = 23.0) -> DataFrame:
    return Px.imputed_age_mean(tables.passengers(spark, folder, ["Pclass", "Age"]), fill, by=["Pclass"])


def survivor_age_means(spark: SparkSession, folder: str, show: bool = True) -> DataFrame:
    """The mean age of survivors and of the others, which is also printed unless ``show`` is off."""
    result = Px.survivor_age_means(tables.passengers(spark, folder, ["Survived", "Age"]))
    if show:
        result = materialize(result, "survivor-age-means")
        Px.print_survivor_age_means(result)
    return result


def survival_by_age_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Survival of the passengers older than each age against all others, to find the best dividing age."""
    return Px.survival_by_cutoff(tables.passengers(spark, folder, ["Survived", "Age"]))


def older_than_group_means(spark: SparkSession, folder: str) -> DataFrame:
    """How many of all passengers are older than the mean of each class and sex."""
    return Px.older_than_group_means(tables.passengers(spark, folder, ["Survived", "Age", "Pclass", "Sex"]))


def survivor_age_test(spark: SparkSession, folder: str) -> DataFrame:
    return Px.welch_test(tables.passengers(spark, folder, ["Survived", "Age"]))


def survival_hypothesis_judgement(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    return Px.survival_hypothesis_judgement(survivor_age_test(spark, folder), alpha)


def age_means_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return Px.age_means_by_group(tables.passengers(spark, folder, ["Pclass", "Sex", "Age"]))


def passenger_last_names(spark: SparkSession, folder: str) -> DataFrame:
    return Px.passenger_last_names(tables.passengers(spark, folder, ["Name"]))


def first_passenger_per_last_name(spark: SparkSession, folder: str) -> DataFrame:
    return Px.first_per_last_name(tables.passengers(spark, folder, ["Name", "Age"]))


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return Px.age_quantiles(tables.passengers(spark, folder, ["Age"]))


def load_passenger_csv(spark: SparkSession, folder: str, out: str | None = None, escape: str = '"') -> DataFrame:
    """Write every passenger row as CSV with a header and read it back with the schema."""
    target = _out(spark, out, "passengers-csv")
    sinks.write_csv(tables.read_table(spark, folder, "passengers"), target, escape=escape)
    return csv_tables.read_passenger_csv(spark, target, escape=escape)


def _list_sides(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Lists A and B, each written as a folder of CSV part files and read back."""
    schema = "row_no bigint, LastName string, Age double"
    for side, rows in zip("AB", R.split_sides(tables.passenger_lists(spark, folder))):
        sinks.write_csv(rows, f"{out}/{side}")
    return tuple(csv_tables.read_csv_files(spark, f"{out}/{side}", schema) for side in "AB")


def _differences_csv(result: DataFrame, out: str) -> None:
    sinks.write_csv(result, f"{out}/differences")


def passenger_list_differences(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Names with a missing value on either list; both lists and the differences are CSV folders in ``out``."""
    columns = ["LastName", "a_row_no", "a_Age", "b_row_no", "b_Age"]
    compute = lambda target: R.missing_value_rows(*_list_sides(spark, folder, target)).select(*columns)
    return sinks.deliver(spark, "list-differences", out, compute, _differences_csv)


def passenger_list_value_differences(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Names on one list only or with different ages, delivered like :func:`passenger_list_differences`."""
    compute = lambda target: R.value_differences(*_list_sides(spark, folder, target))
    return sinks.deliver(spark, "list-value-differences", out, compute, _differences_csv)


def csv_folder_differences(spark: SparkSession, a: str, b: str, out: str | None = None) -> DataFrame:
    """Rows (LastName, Age) that two folders of CSV files do not hold equally often.

    Columns are matched by the names in the headers.  An empty name counts as null.  The
    differences are also written as CSV to ``out`` or a fresh work folder.
    """
    sides = []
    for path in (a, b):
        rows = csv_tables.read_csv_files(spark, path, infer=False)
        R.require_column(rows, "LastName", path)
        sides.append(rows.select(F.nullif("LastName", F.lit("")).alias("LastName"), F.col("Age").cast("double").alias("Age")))
    result = materialize(R.row_count_differences(*sides), "csv-differences")
    sinks.write_csv(result, _out(spark, out, "csv-differences-csv"))
    return result


def passenger_age_report(spark: SparkSession, csv: str) -> DataFrame:
    """Every age figure of a passenger CSV in one row; prints the survivors' and others' means."""
    people = _passengers(spark, "", ["Name", "Age", "Survived"], csv)
    report = materialize(Px.age_report(materialize(people, "passengers")), "age-report")
    Px.print_survivor_age_means(report)
    return report


# --- count runs -----------------------------------------------------------------------


def _count_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.count_lines(spark, folder).select("run", "part_file", "line_no", "value")


def parse_count_lines(spark: SparkSession, folder: str, quarantine_out: str | None = None) -> DataFrame:
    """Typed counts; lines that hold none are written to ``quarantine_out`` or a fresh work folder."""
    lines = _count_lines(spark, folder)
    K.count_line_quarantine(lines).write.mode("overwrite").parquet(_out(spark, quarantine_out, "count-line-quarantine"))
    return K.parse_count_lines(lines)


def count_file_sort(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The lines of each count run by ascending count; delivered as one text file per run."""

    def write(result: DataFrame, target: str) -> None:
        lines = result.select("run", "position", F.concat_ws("\t", "key", F.col("count").cast("string")).alias("value"))
        with new_folder(spark, target) as staged:
            ranked = lines.repartition("run").sortWithinPartitions("run", "position").select("run", "value")
            ranked.write.partitionBy("run").text(staged)

    return sinks.deliver(spark, "ranked-count-runs", out, lambda _: K.count_file_sort(K.parse_count_lines(_count_lines(spark, folder))), write)


def merged_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    return K.merged_run_counts(K.parse_count_lines(_count_lines(spark, folder)))


def count_run_sum_overflow(spark: SparkSession, folder: str) -> DataFrame:
    """Exact totals of count runs whose sums may exceed 64 bits."""
    return K.merged_run_totals(K.parse_count_lines(tables.read_table(spark, folder, "big_count_lines")))


def survival_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Survival by ticket class, sex and port, with all subtotals and the grand total."""
    return Px.survival_rates(tables.passengers(spark, folder, ["Survived", "Pclass", "Sex", "Embarked"]))


def count_run_differences(spark: SparkSession, folder: str) -> DataFrame:
    return K.count_run_differences(merged_run_counts(spark, folder))


def count_output_round_trip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Token counts written as ``token<TAB>count`` lines and read back through the parser."""
    target = _out(spark, out, "token-counts")
    P.token_counts(spark, folder, out=target)
    parsed = count_files.read_count_folder(spark, target)
    return parsed.where(F.col("valid")).select(F.col("key").alias("token"), "count")


# --- corpus files, cleaning and the article index ----------------------------------------


def load_corpus_text_files(spark: SparkSession, folder: str, out: str | None = None, shards=None) -> DataFrame:
    """Export the corpus as shard folders of text files and read them back as lines."""
    target = _out(spark, out, "corpus-files")
    lines = tables.corpus_lines(spark, folder, columns=["shard", "file_name", "line_no", "text"])
    text_files.write_corpus_files(lines, target)
    paths = text_files.shard_folders(target, sorted(shards)) if shards is not None else [f"{target}/*"]
    return text_files.read_corpus_files(spark, paths)


def clean_corpus_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write clean lines and quarantined (null-text) lines as tables; return the clean table.

    The number of dropped copies is recorded in ``<out>/report`` as one row.
    """
    target = _out(spark, out, "clean-corpus")
    raw = tables.read_table(spark, folder, "corpus_lines")
    clean, quarantined = A.clean_lines(raw)
    clean.write.mode("overwrite").parquet(f"{target}/clean")
    quarantined.write.mode("overwrite").parquet(f"{target}/quarantine")
    report = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_id").alias("lines"),
    ).select("rows", "lines", (F.col("rows") - F.col("lines")).alias("repeated_copies_dropped"))
    report.write.mode("overwrite").parquet(f"{target}/report")
    return spark.read.parquet(f"{target}/clean")


def article_index_latest(spark: SparkSession, folder: str, index: str | None = None) -> DataFrame:
    """Upsert the article rows into an index table (a new snapshot per upsert), by default a new one."""
    return upsert_article_index(spark, tables.articles(spark, folder), _out(spark, index, "article-index"))


def upsert_article_index(spark: SparkSession, incoming: DataFrame, index: str) -> DataFrame:
    """Merge ``incoming`` into the index stored under ``index`` and write the next snapshot.

    Snapshots are ``index/v=<n>`` folders; the newest complete one is the index.  Writing a
    new snapshot instead of overwriting keeps readers of the old one safe.
    """
    current = snapshots.latest_snapshot(spark, index)
    if current is None:
        merged, version = A.latest_revisions(incoming), 1
    else:
        path, version = current
        merged, version = A.merge_latest(spark.read.parquet(path), incoming), version + 1
    target = snapshots.snapshot_folder(index, version)
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def survival_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Train on passengers whose id is not divisible by 5, score the others.

    The fitted pipeline is saved to ``out/model`` and the held-out quality measures
    (count, ROC AUC, mean probability, survival rate) to ``out/quality``.
    """
    from wordloom.operators import model as M

    target = _out(spark, out, "survival-model")
    pax = tables.passengers(spark, folder, ["Age", "Sex", "Pclass", "Survived"])
    train, held = M.split_held_out(pax)
    fitted = M.fit(train)
    fitted.write().overwrite().save(f"{target}/model")
    scored = materialize(M.score(fitted, held), "survival-scores")
    M.quality(scored).write.mode("overwrite").parquet(f"{target}/quality")
    return scored.select("PassengerId", "probability")
