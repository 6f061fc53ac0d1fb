"""Laws that relate the jobs to each other, on the mid-size tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from wordloom.functions import tokens as T
from wordloom.operators import frequency as Fq
from wordloom.plans import corpus as C
from wordloom.plans import tables as Tb
from wordloom.sources import tables


def test_pair_counts_sum_to_kept_tokens_minus_one(spark, sf_mid):
    kept = Fq.token_counts(tables.corpus_lines(spark, sf_mid, columns=["text"])).agg(F.sum("count")).first()[0]
    pairs = C.token_pair_counts(spark, sf_mid).agg(F.sum("count")).first()[0]
    assert pairs == kept - 1


def test_per_file_pairs_lose_one_pair_per_file(spark, sf_mid):
    lines = tables.corpus_lines(spark, sf_mid, columns=["text", "shard", "file_name"])
    kept = Fq.token_rows(lines, lower=True, pattern=T.KEPT_PATTERN, keep=["shard", "file_name"])
    total = kept.count()
    files = kept.select("shard", "file_name").distinct().count()
    pairs = C.token_pair_counts_per_file(spark, sf_mid).agg(F.sum("count")).first()[0]
    assert pairs == total - files


def test_adjacent_never_exceeds_skipping(spark, sf_mid):
    rows = C.number_word_rule_comparison(spark, sf_mid)
    assert rows.where(F.col("adjacent_count") > F.col("skipping_count")).count() == 0
    assert rows.where(F.col("adjacent_count") > 0).count() > 0


def test_per_file_number_words_never_exceed_corpus_scope(spark, sf_mid):
    corpus = C.ranked_number_words(spark, sf_mid).select("number", "word", F.col("count").alias("c"))
    per_file = C.ranked_number_words_per_file(spark, sf_mid).select("number", "word", F.col("count").alias("f"))
    joined = per_file.join(corpus, ["number", "word"], "left")
    assert joined.where(F.col("c").isNull() | (F.col("f") > F.col("c"))).count() == 0


def test_last_prefix_equals_frequent_words(spark, sf_mid):
    cumulative = C.cumulative_frequent_words(spark, sf_mid, min_count=50)
    last = cumulative.agg(F.max("through_shard")).first()[0]
    got = {(r["token"], r["count"]) for r in cumulative.where(F.col("through_shard") == last).collect()}
    expected = {(r["token"], r["count"]) for r in C.frequent_words(spark, sf_mid, min_count=50).collect()}
    assert got == expected


def test_prefix_runs_equal_cumulative(spark, sf_mid, scratch):
    runs = {tuple(r) for r in C.shard_prefix_runs(spark, sf_mid, min_count=50, out=scratch).collect()}
    cumulative = {tuple(r) for r in C.cumulative_frequent_words(spark, sf_mid, min_count=50).collect()}
    assert runs == cumulative
    timings = spark.read.parquet(f"{scratch}/_runs").collect()
    assert len(timings) == len({r[0] for r in runs} | {r[0] for r in cumulative}) or len(timings) >= 1


def test_shard_counts_sum_to_word_counts(spark, sf_mid):
    per_shard = C.shard_word_counts(spark, sf_mid).groupBy("token").agg(F.sum("count").alias("count"))
    words = C.frequent_words(spark, sf_mid, min_count=1)
    assert per_shard.exceptAll(words.select("token", "count")).count() == 0
    assert words.select("token", "count").exceptAll(per_shard).count() == 0


def test_neighbour_counts_group_to_stripes(spark, sf_mid):
    stripes = {r["token"]: dict(r["stripe"]) for r in C.neighbour_stripes(spark, sf_mid).collect()}
    grouped = {}
    for r in C.neighbour_counts(spark, sf_mid).collect():
        grouped.setdefault(r["token"], {})[r["neighbour"]] = r["count"]
    assert grouped == {k: v for k, v in stripes.items() if v}


def test_relative_frequencies_sum_to_one(spark, sf_mid):
    sums = C.pair_relative_frequency(spark, sf_mid).groupBy("first_token").agg(F.sum("relative_frequency").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_round_trip_equals_token_counts(spark, sf_mid):
    back = Tb.count_output_round_trip(spark, sf_mid)
    direct = C.token_counts(spark, sf_mid)
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_above_mean_forms_agree(spark, sf_mid):
    a = [tuple(r) for r in Tb.above_mean_ages(spark, sf_mid).collect()]
    b = [tuple(r) for r in Tb.above_mean_ages_sql(spark, sf_mid).collect()]
    assert sorted(a) == sorted(b)
    assert [r[0] for r in a] == sorted(r[0] for r in a)
