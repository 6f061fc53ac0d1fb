"""Article index and corpus delivery checks.

* :func:`latest_revisions` - one row per article, its latest revision;
* :func:`merge_latest` - the upsert rule of the article index;
* :func:`doc_header_index` - ``<doc ...>`` header lines parsed and checked against it;
* :func:`article_word_counts` - lines and kept tokens per article, with its title;
* :func:`delivery_check_per_file` - repeated deliveries, missing text and export span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions import tokens as T
from wordloom.operators.frequency import count_tokens
from wordloom.sources.tables import distinct_by


ARTICLE_COLUMNS = [
    "article_id",
    "title",
    "url",
    "shard",
    "file_name",
    "category",
    "is_redirect",
    "revised_at",
    "exported_at",
]

# A header line: <doc id="N" url="U" title="T"> with digits N, a URL without quotes, any title.
HEADER_PATTERN = r'(?s)\A<doc id="([0-9]+)" url="([^"]*)" title="(.*)">\z'

# A kept token inside a lower-cased line: a whole space-delimited token of 5-25 letters
# or 2-12 digits.  Counting these matches equals counting kept space tokens.
KEPT_IN_LINE = r"(?<![^ ])(?:[a-z]{5,25}|[0-9]{2,12})(?![^ ])"


def latest_revisions(articles: DataFrame, key: str = "article_id", version: str = "revised_at") -> DataFrame:
    """One row per article: the row with the latest ``revised_at``, all columns unchanged.

    Rows with equal key and revision are identical, so ``max_by`` picks a unique row.  The
    aggregation runs partially before the shuffle.
    """
    cols = [c for c in articles.columns if c != key]
    latest = articles.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_latest(index: DataFrame, incoming: DataFrame, key: str = "article_id", version: str = "revised_at") -> DataFrame:
    """Upsert ``incoming`` into ``index``: new keys are inserted, a row replaces the stored
    one only when its version is strictly later; older or equal rows are ignored."""
    tagged = index.withColumn("_src", F.lit(0)).unionByName(incoming.withColumn("_src", F.lit(1)))
    cols = [c for c in index.columns if c != key]
    # Later version wins; on a tie the stored row (_src 0) wins.
    best = tagged.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct(F.col(version), -F.col("_src"))).alias("_row")
    )
    return best.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def doc_header_index(lines: DataFrame, articles: DataFrame, text: str = "text") -> DataFrame:
    """Parse header lines; per article id: first header's url and title, header count and
    whether the id is in the article index."""
    # Copies of a line are dropped after the filter, so only header fields are shuffled.
    headers = lines.where(F.col(text).rlike(HEADER_PATTERN)).select(
        "line_id",
        F.regexp_extract(text, HEADER_PATTERN, 1).try_cast("long").alias("article_id"),
        F.regexp_extract(text, HEADER_PATTERN, 2).alias("url"),
        F.regexp_extract(text, HEADER_PATTERN, 3).alias("title"),
    )
    per_id = distinct_by(headers, "line_id").groupBy("article_id").agg(
        F.min_by(F.struct("url", "title"), F.col("line_id")).alias("_first"),
        F.count(F.lit(1)).alias("header_lines"),
    )
    known = articles.select("article_id").distinct().withColumn("in_index", F.lit(True))
    return per_id.join(known, on="article_id", how="left").select(
        "article_id",
        F.col("_first.url").alias("url"),
        F.col("_first.title").alias("title"),
        "header_lines",
        F.coalesce(F.col("in_index"), F.lit(False)).alias("in_index"),
    )


def kept_tokens_in_line(text: str = "text"):
    """Number of kept space tokens of a line, without exploding it."""
    return F.coalesce(F.regexp_count(F.lower(F.col(text)), F.lit(KEPT_IN_LINE)), F.lit(0))


def article_word_counts(lines: DataFrame, latest_articles: DataFrame, article: str = "article_id") -> DataFrame:
    """Per article found in the corpus: its title (latest revision), lines and kept tokens.

    Lines, which may hold copies by ``line_id``, are reduced to one count per line before
    anything is shuffled; an article holding a large share of the corpus is summed by
    partial aggregation.
    """
    counted = lines.where(F.col(article).isNotNull()).select("line_id", article, kept_tokens_in_line().alias("_kept"))
    per_article = (
        distinct_by(counted, "line_id")
        .groupBy(article)
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("_kept").cast("long").alias("kept_tokens"))
    )
    titles = latest_articles.select(article, "title")
    return per_article.join(titles, on=article, how="left").select(article, "title", "lines", "kept_tokens")


def article_keywords(lines: DataFrame, latest_articles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` kept tokens that set each article apart, by count times ln(N / articles).

    ``lines`` has one row per line; N is the number of articles they belong to.
    """
    lines = lines.where(F.col("article_id").isNotNull())
    counts = count_tokens(lines, T.KEPT_PATTERN, lower=True, by=["article_id"])
    # Asking for the counts here as well lets both sides of the join share one pass over the text.
    spread = counts.groupBy("token").agg(F.count_if(F.col("count") > 0).alias("articles"))
    total = lines.select("article_id").distinct().agg(F.count(F.lit(1)).alias("n"))
    scored = counts.join(spread, "token").withColumn(
        "score", F.round(F.col("count") * F.log(total.scalar() / F.col("articles")), 6)
    )
    best = Window.partitionBy("article_id").orderBy(F.desc("score"), "token")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    titles = latest_articles.select("article_id", "title")
    return ranked.join(titles, "article_id", "left").select("article_id", "title", "rank", "token", "count", "articles", "score")


def delivery_check_per_file(raw_lines: DataFrame) -> DataFrame:
    """Per file over all delivered rows: copies, distinct lines, null text, stray lines,
    export span and largest line number.  Each line is first reduced to one row."""
    per_line = raw_lines.groupBy("shard", "file_name", "line_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.col("text").isNull().cast("int")).alias("_null_text"),
        F.max(F.col("article_id").isNull().cast("int")).alias("_stray"),
        F.min("exported_at").alias("_first"),
        F.max("exported_at").alias("_last"),
        F.max("line_no").alias("_line_no"),
    )
    return per_line.groupBy("shard", "file_name").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.sum("_null_text").cast("long").alias("null_text"),
        F.sum("_stray").cast("long").alias("stray_lines"),
        F.min("_first").alias("first_export"),
        F.max("_last").alias("last_export"),
        F.max("_line_no").cast("int").alias("max_line_no"),
    )


def clean_lines(raw_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: one row per line_id, split by whether text is present."""
    distinct = distinct_by(raw_lines, "line_id")
    return distinct.where(F.col("text").isNotNull()), distinct.where(F.col("text").isNull())
