"""Co-occurrence jobs: word pairs, number-word pairs and neighbour stripes.

Pairs follow corpus order across lines (see :mod:`wordloom.operators.sequence`).  The
order of filtering and pairing matters and is spelled out in each function:

* *filter, then pair* - rejected tokens are removed first, so their neighbours pair up
  (token pairs, word pairs, the skipping number-word rule);
* *pair, then filter* - raw tokens are paired and any token in between breaks a pair
  (the adjacent number-word rule).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions import tokens as T
from wordloom.operators import ranking
from wordloom.operators.sequence import DEFAULT_BUCKET, consecutive_pairs, prefix_sum, selected_pairs
from wordloom.session import materialize, small_tasks, temporary_tables
from wordloom.sources.tables import distinct_by

ORDER = "line_id"
LINES_PER_TASK = 100_000


def _line_tokens(text: str = "text", lower: bool = False, pattern: str | None = None) -> Column:
    src = F.lower(F.col(text)) if lower else F.col(text)
    return T.tokens_matching(src, pattern) if pattern else T.space_tokens(src)


def pair_occurrences(
    lines: DataFrame,
    pattern: str | None,
    lower: bool,
    scope_cols: Sequence[str] = (),
    order_col: str = ORDER,
    bucket_size: int = DEFAULT_BUCKET,
    dedupe: bool = True,
) -> DataFrame:
    """``(first_token, second_token)`` per occurrence: tokens matching ``pattern`` (all if
    None) paired with the previous such token in ``order_col`` order within the scope.
    Copies of a line (same ``order_col``) are dropped unless ``dedupe`` is off."""
    tokens = _line_tokens(lower=lower, pattern=pattern)
    return consecutive_pairs(lines, tokens, order_col, scope_cols, bucket_size, dedupe)


def count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("first_token", "second_token").agg(F.count(F.lit(1)).alias("count"))


def token_pair_counts(lines: DataFrame, scope_cols: Sequence[str] = (), bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Pairs of consecutive kept (lower-cased, length-bounded) tokens, counted."""
    return count_pairs(pair_occurrences(lines, T.KEPT_PATTERN, True, scope_cols, bucket_size=bucket_size))


def frequent_pairs(
    lines: DataFrame, min_count: int = 1000, scope_cols: Sequence[str] = (), bucket_size: int = DEFAULT_BUCKET
) -> DataFrame:
    """Pairs of consecutive case-sensitive words whose total reaches ``min_count``."""
    pairs = count_pairs(pair_occurrences(lines, T.WORD_PATTERN, False, scope_cols, bucket_size=bucket_size))
    return pairs.where(F.col("count") >= min_count)


def pair_relative_frequency(lines: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Each kept-token pair's share among all pairs with the same first token."""
    counts = token_pair_counts(lines, bucket_size=bucket_size)
    totals = counts.groupBy("first_token").agg(F.sum("count").alias("_total"))
    return counts.join(totals, on="first_token", how="inner").select(
        "first_token",
        "second_token",
        "count",
        (F.col("count") / F.col("_total")).cast("double").alias("relative_frequency"),
    )


def split_ids(
    lines: DataFrame,
    split_bytes: int,
    file_cols: Sequence[str] = ("shard", "file_name"),
    order_col: str = ORDER,
    text: str = "text",
) -> DataFrame:
    """Add ``split_id``: the input split of a byte-split text file in which each line starts.

    A line occupies its UTF-8 bytes plus a line feed.  A line-record reader reads one line
    past the end of its split, so a line that starts exactly there belongs to the split
    before.
    """
    sized = lines.withColumn("_bytes", F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + F.lit(1))
    offsets = prefix_sum(sized, "_bytes", order_col, file_cols, out_col="_offset", bucket_size=1 << 16)
    return offsets.withColumn("split_id", F.floor(F.greatest(F.col("_offset") - 1, F.lit(0)) / F.lit(split_bytes)).cast("long")).drop(
        "_bytes", "_offset"
    )


def split_scope_pair_counts(
    lines: DataFrame,
    split_bytes: int = 32 * 1024 * 1024,
    file_cols: Sequence[str] = ("shard", "file_name"),
    bucket_size: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Kept-token pair counts whose pairing resets at every input split of every file."""
    with_split = split_ids(distinct_by(lines, "line_id"), split_bytes, file_cols)
    pairs = pair_occurrences(
        with_split, T.KEPT_PATTERN, True, [*file_cols, "split_id"], bucket_size=bucket_size, dedupe=False
    )
    return count_pairs(pairs)


# --- number-word pairs -------------------------------------------------------------


# A number token and the next word token of a line, with only other tokens in between.
_WORD_OR_NUMBER = "(?:[a-zA-Z]+|[0-9]+)(?![^ ])"
SKIPPING_NUMBER_WORD = f"(?<![^ ])([0-9]+) (?:(?!{_WORD_OR_NUMBER})[^ ]* )*+([a-zA-Z]+)(?![^ ])"


def _counted_number_words(pairs: DataFrame) -> DataFrame:
    pairs = pairs.where(T.is_number("first_token") & T.is_word("second_token"))
    return pairs.groupBy(F.col("first_token").alias("number"), F.col("second_token").alias("word")).agg(
        F.count(F.lit(1)).alias("count")
    )


def _inline_pairs(pattern: str) -> Column:
    """The pairs that the two groups of ``pattern`` find in a line."""
    found = [F.regexp_extract_all(F.col("text"), F.lit(pattern), group) for group in (1, 2)]
    return F.arrays_zip(found[0].alias("first_token"), found[1].alias("second_token"))


def skipping_number_words(
    lines: DataFrame, scope_cols: Sequence[str] = (), bucket_size: int = DEFAULT_BUCKET
) -> DataFrame:
    """``(number, word, count)``: a word directly after a number once other tokens are dropped.

    Equivalent to remembering the latest number and letting the next word consume it.  Only
    a line's number-word pairs and its first and last word or number leave the scan.
    """
    text = F.col("text")
    first = F.nullif(F.regexp_extract(text, f"(?<![^ ]){_WORD_OR_NUMBER}", 0), F.lit(""))
    last = F.nullif(F.regexp_extract(text, f"(?s)\\A.*(?<![^ ])({_WORD_OR_NUMBER})", 1), F.lit(""))
    return _counted_number_words(selected_pairs(lines, _inline_pairs(SKIPPING_NUMBER_WORD), first, last, ORDER, scope_cols, bucket_size))


# A number token directly followed by a word token within one line.
ADJACENT_NUMBER_WORD = "(?<![^ ])([0-9]+) ([a-zA-Z]+)(?![^ ])"


def adjacent_number_words(lines: DataFrame, bucket_size: int = DEFAULT_BUCKET, dedupe: bool = True) -> DataFrame:
    """``(number, word, count)``: a number immediately followed by a word among raw tokens.

    Inside a line the pairs are found by one regular-expression scan (two such pairs
    cannot overlap, since a word never starts one); only the first and last raw token of
    each line take part in the pairing across lines.
    """
    raw = T.space_tokens(F.col("text"))
    first, last = F.get(raw, F.lit(0)), F.get(raw, F.size(raw) - 1)
    return _counted_number_words(selected_pairs(lines, _inline_pairs(ADJACENT_NUMBER_WORD), first, last, ORDER, (), bucket_size, dedupe))


def _nw_asc() -> list[Column]:
    return [F.asc("count"), F.desc("_key")]


def _nw_desc() -> list[Column]:
    return [F.desc("count"), F.asc("_key")]


def ranked_number_words(counts: DataFrame) -> DataFrame:
    """Positions by count ascending, ties by the rendered key ``number:word`` descending."""
    keyed = counts.withColumn("_key", T.pair_key("number", "word"))
    return ranking.with_position(keyed, _nw_asc()).drop("_key")


def ranked_number_words_tail(counts: DataFrame, k: int = 100) -> DataFrame:
    keyed = counts.withColumn("_key", T.pair_key("number", "word"))
    return ranking.tail_k(keyed, _nw_asc(), _nw_desc(), k).drop("_key")


def number_word_key_order(counts: DataFrame) -> DataFrame:
    """Positions in binary order of ``number:word``, as a sorted count file holds them."""
    keyed = counts.withColumn("_key", T.pair_key("number", "word"))
    return ranking.with_position(keyed, [F.asc("_key")]).drop("_key")


def top_number_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent adjacent pairs; ties by number, then word ascending."""
    return ranking.top_k(counts, [F.desc("count"), F.asc("number"), F.asc("word")], k)


def number_word_rule_comparison(skipping: DataFrame, adjacent: DataFrame) -> DataFrame:
    """Both rules' counts side by side for every pair found by either rule."""
    s = skipping.withColumnRenamed("count", "skipping_count")
    a = adjacent.withColumnRenamed("count", "adjacent_count")
    return s.join(a, on=["number", "word"], how="full_outer").select(
        "number",
        "word",
        F.coalesce("skipping_count", F.lit(0)).cast("long").alias("skipping_count"),
        F.coalesce("adjacent_count", F.lit(0)).cast("long").alias("adjacent_count"),
    )


# --- neighbour stripes ---------------------------------------------------------------


def neighbour_rows(lines: DataFrame, text: str = "text") -> DataFrame:
    """``(token, neighbour)`` per centre occurrence and counted neighbour.

    Every lower-cased token is a centre; the raw tokens directly left and right of it on
    the same line count when they are kept tokens.  A centre with no counted neighbour
    yields one row with a null neighbour, so that it still gets an (empty) stripe.
    """
    toks = T.space_tokens(F.lower(F.col(text)))
    exploded = lines.select(toks.alias("_toks")).select("_toks", F.posexplode("_toks").alias("_pos", "token"))
    left = F.get(F.col("_toks"), F.col("_pos") - 1)
    right = F.get(F.col("_toks"), F.col("_pos") + 1)
    empty = T.empty_tokens()
    neighbours = F.concat(
        F.when(T.is_kept(left), F.array(left)).otherwise(empty),
        F.when(T.is_kept(right), F.array(right)).otherwise(empty),
    )
    return exploded.select("token", F.explode_outer(neighbours).alias("neighbour"))


def neighbour_pair_counts(lines: DataFrame) -> DataFrame:
    """Counts per (token, neighbour), including a null-neighbour row per centre token."""
    return neighbour_rows(lines).groupBy("token", "neighbour").agg(F.count(F.lit(1)).alias("count"))


def neighbour_counts(lines: DataFrame) -> DataFrame:
    """Long form of the stripes: one row per centre token and counted neighbour."""
    return neighbour_pair_counts(lines).where(F.col("neighbour").isNotNull())


def neighbour_stripes(lines: DataFrame) -> DataFrame:
    """One row per centre token with its neighbour map (possibly empty).

    Maps are built after counting, so each entry crosses the shuffle once as a count.
    """
    counts = neighbour_pair_counts(lines)
    entry = F.when(F.col("neighbour").isNotNull(), F.struct(F.col("neighbour"), F.col("count")))
    return counts.groupBy("token").agg(F.map_from_entries(F.collect_list(entry)).alias("stripe"))


def neighbour_stripe_segments(lines: DataFrame, segment_size: int = 10_000) -> DataFrame:
    """Stripes of any width, cut into sorted segments of at most ``segment_size`` neighbours.

    One row per segment: ``token``, ``segment`` (from 1), ``neighbours`` (how many the whole
    stripe has), ``first_neighbour``, ``last_neighbour`` and the ``stripe`` between them.
    An ordinary token has one segment, a token without counted neighbours an empty one.
    Entries are placed by one range-partitioned sort and go straight to their segment, so no
    task or row ever holds the whole stripe of a frequent token.  The number of tasks follows
    the number of lines.  :func:`stripe_entries` reads segments back.
    """
    spark = lines.sparkSession
    with temporary_tables(spark) as stored, small_tasks(spark, lines.count() // LINES_PER_TASK):
        placed = ranking.with_position(neighbour_pair_counts(lines), [F.asc("token"), F.asc("neighbour")])
        # Only tokens with more than one segment need their place: one in segment_size entries at most.
        sizes = placed.groupBy("token").agg(F.count("neighbour").alias("_n"), F.max("position").alias("_last"))
        wide = F.broadcast(sizes.where(F.col("_n") > segment_size))
        place = F.col("position") - F.col("_last") + F.col("_n")  # from 1; the null neighbour comes before
        segment = F.greatest(F.floor((place - 1) / segment_size) + 1, F.lit(1)).cast("int")
        entry = F.when(F.col("neighbour").isNotNull(), F.struct("neighbour", "count"))
        cut = placed.join(wide, "token", "left").groupBy("token", segment.alias("segment")).agg(
            F.array_sort(F.collect_list(entry)).alias("_entries"), F.max("_n").alias("_n")
        )
        segments = materialize(
            cut.select(
                "token",
                "segment",
                F.coalesce("_n", F.size("_entries").cast("long")).alias("neighbours"),
                F.get("_entries", F.lit(0))["neighbour"].alias("first_neighbour"),
                F.get("_entries", F.size("_entries") - 1)["neighbour"].alias("last_neighbour"),
                F.map_from_entries("_entries").alias("stripe"),
            ),
            "stripe-segments",
        )
        stored.pop()
    return segments


def stripe_entries(segments: DataFrame, token: str | None = None, neighbour: str | None = None) -> DataFrame:
    """``(token, neighbour, count)`` from stored segments, of all tokens or one.

    With a ``neighbour``, only the one segment that can hold it is opened.
    """
    if token is not None:
        segments = segments.where(F.col("token") == token)
    if neighbour is not None:
        segments = segments.where(F.lit(neighbour).between(F.col("first_neighbour"), F.col("last_neighbour")))
    entries = segments.select("token", F.explode("stripe").alias("neighbour", "count"))
    return entries.where(F.col("neighbour") == neighbour) if neighbour is not None else entries


def stripe_text_lines(stripes: DataFrame) -> DataFrame:
    """``token<TAB>{json map}`` text lines, one per centre token, map keys in binary order."""
    ordered = F.map_from_entries(F.array_sort(F.map_entries(F.col("stripe"))))
    return stripes.select("token", F.concat_ws("\t", F.col("token"), F.to_json(ordered)).alias("value"))
