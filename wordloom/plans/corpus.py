"""End-to-end corpus jobs over a folder of tables.

Each job takes ``(spark, folder)`` plus keyword parameters, reads ``corpus_lines`` (and
``articles`` where needed) from the folder, keeps one row per ``line_id`` and returns a
DataFrame.  Jobs that deliver files write them to ``out``, or to a fresh folder below the
session's work folder, and return the rows they wrote.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import articles as A
from wordloom.operators import cooccurrence as C
from wordloom.operators import frequency as Fq
from wordloom.operators import sketches as S
from wordloom.session import materialize, work_folder
from wordloom.sources import sinks, tables, text_files

FILE = ["shard", "file_name"]


def _lines(spark: SparkSession, folder: str, shards: Iterable[str] | None = None, extra: Iterable[str] = ()) -> DataFrame:
    return tables.corpus_lines(spark, folder, shards=shards, columns=["text", *extra])


def _raw(spark: SparkSession, folder: str, extra: Iterable[str] = ()) -> DataFrame:
    """Lines with their copies: the pairing jobs drop copies inside their own shuffle."""
    return tables.corpus_lines(spark, folder, columns=["text", *extra], dedupe=False)


def _pair_lines(result: DataFrame, out: str) -> None:
    sinks.write_key_count(result, C.T.pair_key("first_token", "second_token"), "count", out)


def token_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Kept tokens, counted; delivered as ``token<TAB>count`` lines."""
    write = lambda result, target: sinks.write_key_count(result, "token", "count", target)
    return sinks.deliver(spark, "token-counts", out, lambda _: Fq.token_counts(_lines(spark, folder)), write)


def number_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Fq.number_token_counts(_lines(spark, folder))


def token_pair_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Pairs of consecutive kept tokens, counted; delivered as ``first:second<TAB>count`` lines."""
    return sinks.deliver(spark, "token-pair-counts", out, lambda _: C.token_pair_counts(_raw(spark, folder)), _pair_lines)


def text_folder_counts(spark: SparkSession, folders: Sequence[str] | str, out: str | None = None) -> DataFrame:
    """Count kept tokens and pairs of consecutive ones over one or more folders of text files.

    Returns ``kind`` (token or pair), ``item`` (the token, or ``first:second``) and
    ``count``, and writes ``item<TAB>count`` lines to ``out`` or a fresh work folder.  Pairs
    run on across lines, files and folders, in the order of the files' paths.
    """
    lines = text_files.read_ordered_lines(spark, folders)
    # No line comes twice here; dedupe lets the tokens share the shuffle of the pairs.
    tokens = Fq.token_counts(lines, dedupe=True).select(F.lit("token").alias("kind"), F.col("token").alias("item"), "count")
    pairs = C.token_pair_counts(lines).select(
        F.lit("pair").alias("kind"), C.T.pair_key("first_token", "second_token").alias("item"), "count"
    )
    result = materialize(tokens.unionByName(pairs), "text-folder-counts")
    sinks.write_key_count(result, "item", "count", out or work_folder(spark, "text-folder-count-lines"))
    return result


def token_pair_counts_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return C.token_pair_counts(_raw(spark, folder, extra=FILE), scope_cols=FILE)


def split_scope_pair_counts(spark: SparkSession, folder: str, split_bytes: int = 32 * 1024 * 1024) -> DataFrame:
    return C.split_scope_pair_counts(_raw(spark, folder, extra=FILE), split_bytes=split_bytes)


def pair_relative_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return C.pair_relative_frequency(_raw(spark, folder))


def neighbour_stripes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Neighbour maps of all tokens; delivered as one ``token<TAB>{map}`` line per token."""
    write = lambda result, target: sinks.write_lines(C.stripe_text_lines(result), "value", target)
    return sinks.deliver(spark, "neighbour-stripes", out, lambda _: C.neighbour_stripes(_lines(spark, folder)), write)


def neighbour_stripe_segments(spark: SparkSession, folder: str, segment_size: int = 10_000) -> DataFrame:
    """Neighbour maps cut into sorted segments, for corpora whose frequent tokens have too many neighbours for one row."""
    return C.neighbour_stripe_segments(_lines(spark, folder), segment_size)


def neighbour_counts(spark: SparkSession, folder: str) -> DataFrame:
    return C.neighbour_counts(_lines(spark, folder))


def frequent_words(
    spark: SparkSession, folder: str, min_count: int = 1000, shards: Iterable[str] | None = None, out: str | None = None
) -> DataFrame:
    """Frequent words of some shards or all; delivered as ``(word,count)`` lines."""
    write = lambda result, target: sinks.write_tuples(result, "token", "count", target)
    return sinks.deliver(spark, "frequent-words", out, lambda _: Fq.frequent_words(_lines(spark, folder, shards=shards), min_count), write)


def frequent_words_sorted_output(
    spark: SparkSession, folder: str, min_count: int = 1000, out: str | None = None
) -> DataFrame:
    """Frequent words in binary order; delivered as one file of ``word<TAB>count`` lines."""
    write = lambda result, target: sinks.write_key_count(result, "token", "count", target, single_file_order=["position"])
    return sinks.deliver(spark, "sorted-frequent-words", out, lambda _: Fq.frequent_words_sorted(_lines(spark, folder), min_count), write)


def frequent_pairs(spark: SparkSession, folder: str, min_count: int = 1000, out: str | None = None) -> DataFrame:
    """Frequent pairs of consecutive words; delivered as ``first:second<TAB>count`` lines."""
    return sinks.deliver(spark, "frequent-pairs", out, lambda _: C.frequent_pairs(_raw(spark, folder), min_count), _pair_lines)


def frequent_pairs_per_file(spark: SparkSession, folder: str, min_count: int = 1000) -> DataFrame:
    return C.frequent_pairs(_raw(spark, folder, extra=FILE), min_count, scope_cols=FILE)


def ranked_words(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All words by ascending count, in two steps as for a count run: unsorted counts are
    written to ``out/between`` and read back; the ranking is one file in ``out/ranked``."""

    def compute(target: str) -> DataFrame:
        counts = Fq.word_counts(_lines(spark, folder), rule="whitespace")
        counts = sinks.round_trip_key_count(counts, "token", "count", f"{target}/between")
        return Fq.ranking.with_position(counts, [F.asc("count"), F.desc("token")])

    write = lambda result, target: sinks.write_key_count(result, "token", "count", f"{target}/ranked", single_file_order=["position"])
    return sinks.deliver(spark, "ranked-words", out, compute, write)


def ranked_words_tail(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return Fq.ranked_words_tail(_lines(spark, folder), k)


def top_words(spark: SparkSession, folder: str, k: int = 100, out: str | None = None) -> DataFrame:
    """The most frequent words; delivered as one file of ``(word,count)`` lines."""
    write = lambda result, target: sinks.write_tuples(result, "token", "count", target, single_file_order=["rank"])
    return sinks.deliver(spark, "top-words", out, lambda _: Fq.top_words(_lines(spark, folder), k), write)


def top_words_per_shard(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return Fq.top_words_per_shard(_lines(spark, folder, extra=["shard"]), k)


def shard_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Fq.shard_word_counts(_lines(spark, folder, extra=["shard"]))


def _shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard column alone: copies do not change the set of shards, so no de-duplication."""
    return tables.read_table(spark, folder, "corpus_lines").select("shard")


def cumulative_frequent_words(spark: SparkSession, folder: str, min_count: int = 1000) -> DataFrame:
    lines = _lines(spark, folder, extra=["shard"])
    return Fq.cumulative_frequent_words(lines, min_count, shards=_shards(spark, folder))


def vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    return Fq.vocabulary_growth(_lines(spark, folder, extra=["shard"]), shards=_shards(spark, folder))


def approx_vocabulary_by_shard(spark: SparkSession, folder: str) -> DataFrame:
    return Fq.approx_vocabulary_by_shard(_lines(spark, folder, extra=["shard"]))


def word_article_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return Fq.word_article_frequency(_lines(spark, folder, extra=["article_id"]))


def frequent_words_by_category(spark: SparkSession, folder: str, min_count: int = 1000) -> DataFrame:
    latest = A.latest_revisions(tables.articles(spark, folder))
    return Fq.frequent_words_by_category(_lines(spark, folder, extra=["article_id"]), latest, min_count)


def _skipping(spark: SparkSession, folder: str, per_file: bool = False) -> DataFrame:
    if per_file:
        return C.skipping_number_words(_raw(spark, folder, extra=FILE), scope_cols=FILE)
    return C.skipping_number_words(_raw(spark, folder))


def ranked_number_words(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Number-word pairs by ascending count, in two steps like :func:`ranked_words`."""

    def compute(target: str) -> DataFrame:
        keyed = _skipping(spark, folder).select(C.T.pair_key("number", "word").alias("key"), "count")
        between = sinks.round_trip_key_count(keyed, "key", "count", f"{target}/between")
        number, word = (F.substring_index("key", ":", side) for side in (1, -1))
        return C.ranked_number_words(between.select(number.alias("number"), word.alias("word"), "count"))

    write = lambda result, target: sinks.write_key_count(
        result, C.T.pair_key("number", "word"), "count", f"{target}/ranked", single_file_order=["position"]
    )
    return sinks.deliver(spark, "ranked-number-words", out, compute, write)


def ranked_number_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return C.ranked_number_words(_skipping(spark, folder, per_file=True))


def ranked_number_words_tail(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return C.ranked_number_words_tail(_skipping(spark, folder), k)


def number_word_key_order(spark: SparkSession, folder: str) -> DataFrame:
    return C.number_word_key_order(_skipping(spark, folder))


def top_number_words(spark: SparkSession, folder: str, k: int = 100, out: str | None = None) -> DataFrame:
    """The most frequent adjacent pairs; delivered as one file of ``(number:word,count)`` lines."""
    write = lambda result, target: sinks.write_tuples(result, C.T.pair_key("number", "word"), "count", target, single_file_order=["rank"])
    return sinks.deliver(spark, "top-number-words", out, lambda _: C.top_number_words(C.adjacent_number_words(_raw(spark, folder)), k), write)


def number_word_rule_comparison(spark: SparkSession, folder: str) -> DataFrame:
    lines = _raw(spark, folder)
    return C.number_word_rule_comparison(C.skipping_number_words(lines), C.adjacent_number_words(lines))


def article_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    latest = A.latest_revisions(tables.articles(spark, folder))
    return A.article_word_counts(_raw(spark, folder, extra=["article_id"]), latest)


def article_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The words that set each article apart from the rest of the corpus."""
    latest = A.latest_revisions(tables.articles(spark, folder))
    return A.article_keywords(_lines(spark, folder, extra=["article_id"]), latest, k)


def doc_header_index(spark: SparkSession, folder: str) -> DataFrame:
    return A.doc_header_index(_raw(spark, folder), tables.articles(spark, folder))


def delivery_check_per_file(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.corpus_lines(spark, folder, dedupe=False)
    return A.delivery_check_per_file(raw)


def approx_top_words(spark: SparkSession, folder: str, k: int = 100, capacity: int = 2000) -> DataFrame:
    """The k most frequent words estimated from merged Misra-Gries summaries."""
    words = Fq.token_rows(_lines(spark, folder), pattern=C.T.WORD_PATTERN)
    top = S.approx_top(words, k, key="token", capacity=capacity)
    return top.select(F.col("key").alias("token"), "estimated_count", "rank")


def approx_frequent_pairs(spark: SparkSession, folder: str, min_count: int = 1000, capacity: int = 2000) -> DataFrame:
    """Word pairs whose count may reach ``min_count``, from merged Misra-Gries summaries.

    The pairs are produced exactly (in corpus order); only their counting is approximate,
    so no task holds more than ``capacity`` pair counters.
    """
    pairs = C.pair_occurrences(_raw(spark, folder), C.T.WORD_PATTERN, False)
    keyed = pairs.select(F.concat_ws(" ", "first_token", "second_token").alias("key"))
    found = S.approx_at_least(keyed, min_count, capacity=capacity)
    return found.select(
        F.substring_index("key", " ", 1).alias("first_token"),
        F.substring_index("key", " ", -1).alias("second_token"),
        "estimated_count",
    )


def neighbour_stripes_text_output(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stripes written as ``token<TAB>{json map}`` text lines and read back."""
    from wordloom.session import work_folder

    target = out or work_folder(spark, "stripes")
    lines = C.stripe_text_lines(C.neighbour_stripes(_lines(spark, folder)))
    sinks.write_lines(lines, "value", target)
    return spark.read.text(target)


def shard_prefix_runs(
    spark: SparkSession, folder: str, min_count: int = 1000, out: str | None = None
) -> DataFrame:
    """Run frequent_words on the first 1, 2, ... n shards, one output folder per prefix.

    Each run reads only its shards (the filter reaches the Parquet scan), replaces the
    folder ``out/<last shard>`` and records its wall time; the times are written to
    ``out/_runs`` as a small table.  Returns the union of all runs.
    """
    import time

    from wordloom.session import work_folder

    target = out or work_folder(spark, "prefix-runs")
    # One row per shard folder reaches the driver: the list of runs to make.
    shards = sorted(r[0] for r in tables.read_table(spark, folder, "corpus_lines").select("shard").distinct().collect())
    timings = []
    for i, last in enumerate(shards, start=1):
        start = time.time()
        result = Fq.frequent_words(_lines(spark, folder, shards=shards[:i]), min_count)
        result.write.mode("overwrite").parquet(f"{target}/{last}")
        timings.append((last, i, time.time() - start))
    spark.createDataFrame(timings, "through_shard string, shards int, seconds double").write.mode(
        "overwrite"
    ).parquet(f"{target}/_runs")
    runs = [spark.read.parquet(f"{target}/{s}").withColumn("through_shard", F.lit(s)) for s in shards]
    if not runs:
        return spark.createDataFrame([], "through_shard string, token string, count bigint")
    union = runs[0]
    for r in runs[1:]:
        union = union.unionByName(r)
    return union.select("through_shard", "token", "count")
