"""Token frequency jobs: counts, thresholds, rankings and shard-wise statistics.

All functions take a lines DataFrame (one row per line, de-duplicated) with a ``text``
column and return a lazy DataFrame.  Counting explodes tokens and aggregates with
Spark's partial (map-side) aggregation, so only one row per distinct key and task
crosses the shuffle; thresholds apply to final totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions import tokens as T
from wordloom.operators import ranking
from wordloom.operators.sequence import cut_lines

RULES = {"space": T.space_tokens, "whitespace": T.whitespace_tokens}


def token_rows(
    lines: DataFrame,
    text: str = "text",
    rule: str = "space",
    lower: bool = False,
    pattern: str | None = None,
    keep: Sequence[str] = (),
    dedupe: bool = False,
) -> DataFrame:
    """One row per token occurrence (column ``token``), optionally only those of a class.

    With a class pattern, the matching tokens are extracted by one scan of each line, so
    rejected tokens never become rows.  With ``dedupe``, copies of a ``line_id`` are dropped
    the way the pairing jobs drop them, so a plan that also pairs these tokens cuts the text
    once and both read the same shuffle.
    """
    src = F.lower(F.col(text)) if lower else F.col(text)
    tokens = T.tokens_matching(src, pattern, rule) if pattern else RULES[rule](src)
    if dedupe:
        lines, tokens = cut_lines(lines, tokens, "line_id", keep, dedupe), F.col("_cut")
    return lines.select(*keep, F.explode(tokens).alias("token"))


def count_tokens(
    lines: DataFrame,
    pattern: str,
    lower: bool = False,
    rule: str = "space",
    by: Sequence[str] = (),
    text: str = "text",
    dedupe: bool = False,
) -> DataFrame:
    """``(*by, token, count)`` for every distinct token matching ``pattern``."""
    rows = token_rows(lines, text=text, rule=rule, lower=lower, pattern=pattern, keep=by, dedupe=dedupe)
    return rows.groupBy(*by, "token").agg(F.count(F.lit(1)).alias("count"))


def token_counts(lines: DataFrame, dedupe: bool = False) -> DataFrame:
    """Lower-cased words of 5-25 letters and numbers of 2-12 digits, counted."""
    return count_tokens(lines, T.KEPT_PATTERN, lower=True, dedupe=dedupe)


def number_token_counts(lines: DataFrame) -> DataFrame:
    """Tokens made only of ASCII digits (leading zeros kept), counted."""
    return count_tokens(lines, T.NUMBER_PATTERN).withColumnRenamed("token", "number")


def word_counts(lines: DataFrame, by: Sequence[str] = (), rule: str = "space") -> DataFrame:
    """Case-sensitive alphabetic words, counted (per ``by`` group if given)."""
    return count_tokens(lines, T.WORD_PATTERN, rule=rule, by=by)


def frequent_words(lines: DataFrame, min_count: int = 1000) -> DataFrame:
    """Words whose total count is at least ``min_count`` (inclusive, on final totals)."""
    return word_counts(lines).where(F.col("count") >= min_count)


def frequent_words_sorted(lines: DataFrame, min_count: int = 1000) -> DataFrame:
    """Frequent words with their position in binary order of the word."""
    return ranking.with_position(frequent_words(lines, min_count), [F.col("token").asc()])


def shard_word_counts(lines: DataFrame, shard: str = "shard") -> DataFrame:
    return word_counts(lines, by=[shard])


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words, by count descending and then word ascending."""
    return ranking.top_k(word_counts(lines), [F.desc("count"), F.asc("token")], k)


def ranked_words(lines: DataFrame) -> DataFrame:
    """All words (split on whitespace runs) by count ascending, ties by word descending."""
    counts = word_counts(lines, rule="whitespace")
    return ranking.with_position(counts, [F.asc("count"), F.desc("token")])


def ranked_words_tail(lines: DataFrame, k: int = 100) -> DataFrame:
    """The last k rows of :func:`ranked_words`, positioned 1..k in ascending order."""
    counts = word_counts(lines, rule="whitespace")
    return ranking.tail_k(counts, [F.asc("count"), F.desc("token")], [F.desc("count"), F.asc("token")], k)


def top_words_per_shard(lines: DataFrame, k: int = 10, shard: str = "shard") -> DataFrame:
    counts = word_counts(lines, by=[shard])
    return ranking.top_k_per_group(counts, [shard], [F.desc("count"), F.asc("token")], k)


def shard_index(shards: DataFrame, shard: str = "shard") -> DataFrame:
    """``(shard, shard_no, shards)``: the shards present, numbered 1.. in binary order of
    name, with their number.

    ``shards`` holds one row per shard or per line; only its distinct shard names count.
    The table has one row per shard folder, so the single-partition window stays small.
    """
    names = shards.select(shard).distinct()
    return names.select(
        shard,
        F.row_number().over(Window.orderBy(shard)).cast("int").alias("shard_no"),
        F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))).cast("int").alias("shards"),
    )


def cumulative_frequent_words(
    lines: DataFrame, min_count: int = 1000, shard: str = "shard", shards: DataFrame | None = None
) -> DataFrame:
    """For every shard prefix (in name order) the words whose prefix total reaches ``min_count``.

    One scan: counts per (shard, word), a running sum per word over its shards, and each
    running total is then valid from its shard up to the next shard holding the word.
    Rows are emitted only for prefixes in which the word qualifies.  ``shards`` lists the
    shards present (default: those of ``lines``); pass a narrow table to spare a pass.
    """
    counts = word_counts(lines, by=[shard])
    index = shard_index(shards if shards is not None else lines, shard)
    c = counts.join(index, on=shard, how="inner")
    per_word = Window.partitionBy("token").orderBy("shard_no")
    c = c.select(
        "token",
        "shard_no",
        F.sum("count").over(per_word.rowsBetween(Window.unboundedPreceding, 0)).alias("count"),
        F.coalesce(F.lead("shard_no").over(per_word) - 1, F.col("shards")).alias("_until"),
    ).where(F.col("count") >= min_count)
    c = c.select("token", "count", F.explode(F.sequence(F.col("shard_no"), F.col("_until"))).alias("shard_no"))
    return c.join(index.select(shard, "shard_no"), on="shard_no", how="inner").select(
        F.col(shard).alias("through_shard"), "token", "count"
    )


def vocabulary_growth(lines: DataFrame, shard: str = "shard", shards: DataFrame | None = None) -> DataFrame:
    """Distinct kept tokens first seen in each shard, and the running vocabulary size."""
    kept = count_tokens(lines, T.KEPT_PATTERN, lower=True, by=[shard])
    index = shard_index(shards if shards is not None else lines, shard)
    first_seen = (
        kept.join(index, on=shard, how="inner")
        .groupBy("token")
        .agg(F.min("shard_no").alias("shard_no"))
        .groupBy("shard_no")
        .agg(F.count(F.lit(1)).alias("new_tokens"))
    )
    growth = index.join(first_seen, on="shard_no", how="left").select(
        F.col(shard).alias("through_shard"),
        "shard_no",
        F.coalesce(F.col("new_tokens"), F.lit(0)).cast("long").alias("new_tokens"),
    )
    running = Window.orderBy("shard_no").rowsBetween(Window.unboundedPreceding, 0)
    return growth.select(
        "through_shard", "new_tokens", F.sum("new_tokens").over(running).cast("long").alias("vocabulary")
    )


def word_article_frequency(lines: DataFrame, article: str = "article_id") -> DataFrame:
    """Per kept token: how many articles hold it and how often it occurs in them."""
    rows = token_rows(
        lines.where(F.col(article).isNotNull()), lower=True, pattern=T.KEPT_PATTERN, keep=[article]
    )
    per_article = rows.groupBy("token", article).agg(F.count(F.lit(1)).alias("_n"))
    return per_article.groupBy("token").agg(
        F.count(F.lit(1)).alias("articles"), F.sum("_n").cast("long").alias("count")
    )


def approx_vocabulary_by_shard(lines: DataFrame, shard: str = "shard", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct kept tokens per shard (relative error ``rsd``).

    A shard whose lines hold no kept token has the estimate 0.
    """
    # The null that stands for a line without tokens is not counted, but keeps its shard.
    tokens = F.explode_outer(T.tokens_matching(F.lower("text"), T.KEPT_PATTERN)).alias("token")
    return lines.select(shard, tokens).groupBy(shard).agg(F.approx_count_distinct("token", rsd).cast("long").alias("distinct_tokens"))


def frequent_words_by_category(
    lines: DataFrame, latest_articles: DataFrame, min_count: int = 1000, article: str = "article_id"
) -> DataFrame:
    """Words per article category reaching ``min_count``; unknown category is its own group.

    Words are first counted per article (a small table), then joined to the article's
    category, so the join never sees raw lines.
    """
    per_article = word_counts(lines, by=[article])
    cats = latest_articles.select(article, "category")
    joined = per_article.join(cats, on=article, how="left")
    return (
        joined.groupBy("category", "token")
        .agg(F.sum("count").cast("long").alias("count"))
        .where(F.col("count") >= min_count)
    )
