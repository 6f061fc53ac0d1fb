"""Order-dependent operators over token sequences that span many rows.

A corpus is a table of lines; pairing "each token with the previous token" must follow the
corpus order across line (and, in corpus scope, file) boundaries.  A plain ``lag`` over an
unpartitioned window would pull every token into one task, so pairs are built in three
parts instead:

1. pairs inside one line come from its own tokens;
2. pairs between lines need only each line's first and last token: these narrow rows are
   partitioned into *buckets* of ``bucket_size`` consecutive order values, and a window over
   each sorted bucket joins the last token of one line to the first of the next;
3. pairs between buckets come from one summary row per bucket (its first and last token);
   buckets are grouped into super-buckets the same way, so the only unpartitioned window
   sees one row per ``bucket_size ** 2`` order values.

Text is cut into tokens, or straight into the wanted pairs, where it is read; no shuffle
carries it.  Copies of a line are dropped by one aggregation over what was cut from them.
Lines without tokens are skipped, so their neighbours pair up.  ``scope_cols`` resets the
pairing at every change of scope (a file, an input split); with no scope columns the whole
corpus is one sequence.  A bucket holds at most ``bucket_size`` lines, so a file holding a
third of the corpus is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.sources.tables import distinct_by

DEFAULT_BUCKET = 1 << 12


def _bucket(order: Column | str, bucket_size: int) -> Column:
    """Integer bucket of an integral order value; ``bucket_size`` must be a power of two."""
    if bucket_size <= 0 or bucket_size & (bucket_size - 1):
        raise ValueError(f"bucket_size must be a power of two, not {bucket_size}")
    o = F.col(order) if isinstance(order, str) else order
    return F.shiftright(o.cast("long"), bucket_size.bit_length() - 1)


def _join_same(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join on ``keys`` with null-safe equality, keeping one copy of each key.

    Null-safe keys keep the optimizer from inferring extra not-null filters on one branch,
    which would stop it from reusing the shuffle the branches share.
    """
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def _previous_tail(
    tails: DataFrame,
    scope: list[str],
    bucket_col: str,
    tail_col: str,
    bucket_size: int,
    depth: int,
    extra: Sequence[str] = (),
) -> DataFrame:
    """``(scope, bucket, *extra, _prev_tail)``: the tail of the nearest earlier bucket.

    Buckets are grouped into super-buckets of ``bucket_size``; a window inside each
    super-bucket finds the previous bucket, and the first bucket of a super-bucket takes
    the tail of the previous super-bucket, found the same way one level up.
    """
    if depth == 0:
        w = Window.partitionBy(*scope).orderBy(bucket_col)
        return tails.select(*scope, bucket_col, *extra, F.lag(tail_col).over(w).alias("_prev_tail"))
    up, up_tail = f"_super{depth}", f"_stail{depth}"
    # One shuffle by (scope, super-bucket) feeds all three uses of this level below, so
    # the rows under it are computed once and the branches share its output.
    sup = tails.withColumn(up, _bucket(bucket_col, bucket_size)).repartition(*scope, up)
    w = Window.partitionBy(*scope, up).orderBy(bucket_col)
    sup = sup.withColumn("_prev_tail", F.lag(tail_col).over(w))
    # Carrying the extra columns keeps this branch's shuffle identical to the others'.
    carried = F.struct(F.col(tail_col).alias("t"), *[F.col(c) for c in extra])
    super_tails = sup.groupBy(*scope, up).agg(F.max_by(carried, bucket_col).alias("_st")).select(
        *scope, up, F.col("_st.t").alias(up_tail)
    )
    prev_super = _previous_tail(super_tails, scope, up, up_tail, bucket_size, depth - 1)
    firsts = sup.where(F.col("_prev_tail").isNull()).select(*scope, up, bucket_col, *extra)
    fixed = _join_same(firsts, prev_super.drop(up_tail), [*scope, up]).select(
        *scope, bucket_col, *extra, "_prev_tail"
    )
    inner = sup.where(F.col("_prev_tail").isNotNull()).select(*scope, bucket_col, *extra, "_prev_tail")
    return inner.unionByName(fixed)


def boundary_pairs(summary: DataFrame, scope_cols: Sequence[str], bucket_size: int, levels: int = 1) -> DataFrame:
    """Pairs across bucket boundaries from ``(scope, _bucket, _head, _tail)`` summaries.

    Buckets without tokens have a null head and are left out, so each head pairs with
    the tail of the nearest earlier non-empty bucket of its scope.
    """
    scope = list(scope_cols)
    rows = summary.where(F.col("_head").isNotNull()).select(*scope, "_bucket", "_head", "_tail")
    prev = _previous_tail(rows, scope, "_bucket", "_tail", bucket_size, levels, extra=["_head"])
    return prev.where(F.col("_prev_tail").isNotNull()).select(
        F.col("_prev_tail").alias("first_token"), F.col("_head").alias("second_token")
    )


def cut_lines(lines: DataFrame, cut: Column, order_col: str, scope: Sequence[str], dedupe: bool) -> DataFrame:
    """One row per line with ``_cut``, all that is needed of its text.

    With ``dedupe`` the copies of an order value (identical re-deliveries) are dropped by an
    aggregation that reduces them inside each input split first, so a line delivered any
    number of times crosses the shuffle once per task at most.
    """
    rows = lines.select(*scope, order_col, cut.alias("_cut"))
    return distinct_by(rows, [*scope, order_col]) if dedupe else rows


def pairs_between_lines(ends: DataFrame, order_col: str, scope_cols: Sequence[str], bucket_size: int, levels: int = 1) -> DataFrame:
    """Each line's ``_first`` token with the ``_last`` token of the line before it in its scope.

    ``ends`` has a row for every line with tokens.  One shuffle of these narrow rows serves
    both the pairs inside buckets and the bucket summaries.
    """
    scope = list(scope_cols)
    rows = ends.withColumn("_bucket", _bucket(order_col, bucket_size)).repartition(*scope, "_bucket")
    previous = F.lag("_last").over(Window.partitionBy(*scope, "_bucket").orderBy(order_col))
    within = rows.select(previous.alias("first_token"), F.col("_first").alias("second_token")).where("first_token is not null")
    summary = rows.groupBy(*scope, "_bucket").agg(F.min_by("_first", order_col).alias("_head"), F.max_by("_last", order_col).alias("_tail"))
    return within.unionByName(boundary_pairs(summary, scope, bucket_size, levels))


def consecutive_pairs(
    lines: DataFrame,
    tokens: Column,
    order_col: str = "line_id",
    scope_cols: Sequence[str] = (),
    bucket_size: int = DEFAULT_BUCKET,
    dedupe: bool = True,
    levels: int = 1,
) -> DataFrame:
    """All ordered pairs of consecutive elements of the concatenated ``tokens`` arrays.

    ``lines`` holds one row per ``order_col`` value within each scope (or identical copies
    of it when ``dedupe`` is set); ``tokens`` is an array expression over its columns
    (filter it first to skip rejected tokens).  Returns one ``(first_token, second_token)``
    row per pair occurrence; aggregate it as needed.
    """
    scope = list(scope_cols)
    rows = cut_lines(lines, tokens, order_col, scope, dedupe)
    placed = rows.select("_cut", F.posexplode("_cut").alias("_pos", "second_token")).where("_pos > 0")
    within = placed.select(F.get("_cut", F.col("_pos") - 1).alias("first_token"), "second_token")
    ends = rows.where(F.size("_cut") > 0).select(
        *scope, order_col, F.get("_cut", F.lit(0)).alias("_first"), F.get("_cut", F.size("_cut") - 1).alias("_last")
    )
    return within.unionByName(pairs_between_lines(ends, order_col, scope, bucket_size, levels))


PAIR_TYPE = "array<struct<first_token:string,second_token:string>>"


def selected_pairs(
    lines: DataFrame,
    inline: Column,
    first: Column,
    last: Column,
    order_col: str = "line_id",
    scope_cols: Sequence[str] = (),
    bucket_size: int = DEFAULT_BUCKET,
    dedupe: bool = True,
    levels: int = 1,
) -> DataFrame:
    """Pairs of consecutive tokens where the caller picks the pairs inside each line.

    ``inline`` is the array of wanted ``(first_token, second_token)`` pairs inside a line;
    ``first`` and ``last`` are the line's first and last token (null when it has none).
    Pairs across lines are every (last token of the previous line with tokens, first
    token of the line), in corpus order within the scope; filter them as needed.  Useful
    when only a few in-line pairs matter, so that the other tokens never leave the scan.
    """
    scope = list(scope_cols)
    cut = F.struct(inline.cast(PAIR_TYPE).alias("pairs"), first.alias("first"), last.alias("last"))
    rows = cut_lines(lines, cut, order_col, scope, dedupe)
    within = rows.select(F.inline("_cut.pairs"))
    ends = rows.where("_cut.first is not null").select(*scope, order_col, F.col("_cut.first").alias("_first"), F.col("_cut.last").alias("_last"))
    return within.unionByName(pairs_between_lines(ends, order_col, scope, bucket_size, levels))


def prefix_sum(
    df: DataFrame,
    value_col: str,
    order_col: str,
    scope_cols: Sequence[str] = (),
    out_col: str = "prefix",
    bucket_size: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all earlier rows of the same scope.

    Exclusive running sum in ``order_col`` order, computed per bucket and then corrected by
    the running total of the preceding buckets, so no window partition outgrows a bucket.
    """
    scope = list(scope_cols)
    d = df.withColumn("_bucket", _bucket(order_col, bucket_size))
    in_bucket = Window.partitionBy(*scope, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.coalesce(F.sum(value_col).over(in_bucket), F.lit(0)))
    totals = d.groupBy(*scope, "_bucket").agg(F.sum(value_col).alias("_btotal"))
    earlier = Window.partitionBy(*scope).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*scope, "_bucket", F.coalesce(F.sum("_btotal").over(earlier), F.lit(0)).alias("_base"))
    return (
        _join_same(d, totals, [*scope, "_bucket"])
        .withColumn(out_col, F.col("_base") + F.col("_local"))
        .drop("_bucket", "_local", "_base")
    )
