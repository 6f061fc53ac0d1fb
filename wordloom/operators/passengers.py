"""Passenger-table analytics: rows above a mean, cohort means, a Welch test, quantiles.

Inputs are passenger DataFrames with one row per ``PassengerId``.  Means are single-pass
aggregates with partial aggregation; a mean used as a threshold is a scalar subquery
(``DataFrame.scalar()``), evaluated once and never collected by hand.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wordloom.functions.names import imputed_mean, last_name
from wordloom.operators.ranking import with_position
from wordloom.operators.sequence import prefix_sum
from wordloom.operators.thresholds import above_thresholds

# The two query forms of the above-mean job, over registered views.
ABOVE_MEAN_SQL = """
SELECT DISTINCT LastName, Age, (SELECT average_age FROM {mean}) AS average_age
FROM {passengers}
WHERE Age > (SELECT average_age FROM {mean})
ORDER BY LastName
"""

MEAN_SQL = "SELECT avg(Age) AS average_age FROM {passengers}"

# The threshold comes from two registered aggregates: one reduces groups of bounded size to
# a sum and a count each, the other merges those.
ABOVE_IMPUTED_SQL = """
WITH grouped AS (
  SELECT Age, pmod(spread, (SELECT 1 + count(*) DIV {group_rows} FROM {passengers})) AS part FROM {passengers}
), parts AS (
  SELECT imputed_mean_part(Age) AS part FROM grouped GROUP BY part
)
SELECT Name, Age, LastName
FROM {passengers}
WHERE Age > (SELECT imputed_mean_of_parts(part) FROM parts)
"""
GROUP_ROWS = 100_000


def with_last_name(df: DataFrame, name: str = "Name") -> DataFrame:
    return df.withColumn("LastName", last_name(name))


def passenger_last_names(df: DataFrame) -> DataFrame:
    return with_last_name(df).select("PassengerId", "Name", "LastName")


def above_mean(df: DataFrame, value: str = "Age", mean_col: str = "AverageAge") -> DataFrame:
    """Distinct (LastName, value) rows strictly above the mean of ``value``, sorted by name."""
    mean = df.agg(F.avg(value)).scalar()
    rows = with_last_name(df).withColumn(mean_col, mean).where(F.col(value) > F.col(mean_col))
    return rows.select("LastName", value, mean_col).distinct().orderBy("LastName")


def above_mean_sql(
    spark: SparkSession, df: DataFrame, view: str = "passengers", mean_view: str = "passenger_mean_age"
) -> DataFrame:
    """The rows of :func:`above_mean` through SQL over two registered views.

    The mean view is read through an uncorrelated scalar subquery, which runs once.
    """
    with_last_name(df).createOrReplaceTempView(view)
    spark.sql(MEAN_SQL.format(passengers=view)).createOrReplaceTempView(mean_view)
    return spark.sql(ABOVE_MEAN_SQL.format(passengers=view, mean=mean_view))


def above_imputed_mean(
    spark: SparkSession, df: DataFrame, fill: float = 23.0, view: str = "passengers_imputed", group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Passengers whose own Age exceeds the fill-imputed mean (a 32-bit float).

    The mean is computed in SQL by the aggregates of :func:`register_imputed_mean_parts`,
    over groups of about ``group_rows`` rows, so no Python worker sees the whole table.
    """
    register_imputed_mean_parts(spark, fill)
    with_last_name(df).withColumn("spread", F.xxhash64(*df.columns)).createOrReplaceTempView(view)
    return spark.sql(ABOVE_IMPUTED_SQL.format(passengers=view, group_rows=int(group_rows)))


def imputed_age_mean(df: DataFrame, fill: float = 23.0, by: list[str] | None = None) -> DataFrame:
    agg = imputed_mean("Age", fill).alias("mean_age")
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def register_imputed_mean(spark: SparkSession, name: str = "imputed_mean", fill: float = 23.0) -> None:
    """Register ``name(value)`` for SQL: the fill-imputed mean as a 32-bit float.

    This is a pandas aggregate: each group (or the whole table without GROUP BY) is handed
    to one Python worker as a single Series, so use it on bounded groups.  For a whole table
    use :func:`register_imputed_mean_parts`, or the native expression
    :func:`wordloom.functions.names.imputed_mean`.
    """

    @F.pandas_udf("float")
    def _imputed(v: pd.Series) -> float:
        return float(v.fillna(fill).mean()) if len(v) else None

    spark.udf.register(name, _imputed)


def register_imputed_mean_parts(spark: SparkSession, fill: float = 23.0) -> None:
    """Register the fill-imputed mean for SQL in two steps, for tables of any size.

    ``imputed_mean_part(value)`` reduces a group to its sum and count;
    ``imputed_mean_of_parts(part)`` merges the parts of all groups into the mean, a 32-bit
    float.
    """

    @F.pandas_udf("array<double>")
    def _part(v: pd.Series) -> list[float]:
        return [float(v.fillna(fill).sum()), float(len(v))]

    @F.pandas_udf("float")
    def _merged(parts: pd.Series) -> float:
        return float(sum(p[0] for p in parts) / sum(p[1] for p in parts)) if len(parts) else None

    spark.udf.register("imputed_mean_part", _part)
    spark.udf.register("imputed_mean_of_parts", _merged)


def survivor_age_means(df: DataFrame, value: str = "Age", flag: str = "Survived") -> DataFrame:
    return df.agg(
        F.avg(F.when(F.col(flag) == 1, F.col(value))).alias("avg_age_survivors"),
        F.avg(F.when(F.col(flag) == 0, F.col(value))).alias("avg_age_non_survivors"),
    )


def print_survivor_age_means(means: DataFrame) -> None:
    row = means.first()
    print(f"Average age of survivors: {row['avg_age_survivors']}")
    print(f"Average age of non-survivors: {row['avg_age_non_survivors']}")


def age_means_by_group(df: DataFrame, by: list[str] | None = None, value: str = "Age") -> DataFrame:
    keys = by or ["Pclass", "Sex"]
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count(value).alias("with_age"),
        F.avg(value).alias("avg_age"),
    )


def first_per_last_name(df: DataFrame) -> DataFrame:
    """The passenger with the smallest PassengerId of every last name."""
    first = with_last_name(df).groupBy("LastName").agg(
        F.min_by(F.struct("PassengerId", "Name", "Age"), F.col("PassengerId")).alias("_p")
    )
    return first.select("LastName", "_p.PassengerId", "_p.Name", "_p.Age")


def age_quantiles(df: DataFrame, quantiles: tuple[float, ...] = (0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of Age (Greenwald-Khanna summaries merged across tasks).

    Each value is an actual Age; its rank is within ``n / accuracy`` of the exact rank.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = df.agg(F.percentile_approx("Age", qs, accuracy).alias("_ages"))
    return est.select(
        F.posexplode(qs).alias("_i", "quantile"), F.col("_ages")
    ).select("quantile", F.get(F.col("_ages"), F.col("_i")).alias("age"))


def survival_by_cutoff(df: DataFrame, value: str = "Age", flag: str = "Survived") -> DataFrame:
    """For every distinct ``value`` as a cutoff, survival above it and at or below it.

    Rows are counted by value first; the counts up to each cutoff are running sums over the
    distinct values, so no passenger is compared with a cutoff.  Rows without a value are
    left out.  Nobody is above the highest value: its rate and difference are null.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("cutoff")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(flag) == 1).alias("_s")
    )
    ranked = with_position(counts, [F.asc("cutoff")])
    running = prefix_sum(prefix_sum(ranked, "_n", "position", out_col="_n_below"), "_s", "position", out_col="_s_below")
    totals = ranked.agg(F.sum("_n").alias("_all"), F.sum("_s").alias("_all_s"))
    others, others_survivors = F.col("_n_below") + F.col("_n"), F.col("_s_below") + F.col("_s")
    out = running.withColumn("others", others).withColumn("others_survivors", others_survivors)
    out = out.withColumn("older", totals.select("_all").scalar() - F.col("others"))
    out = out.withColumn("older_survivors", totals.select("_all_s").scalar() - F.col("others_survivors"))
    older_rate, others_rate = F.try_divide("older_survivors", "older"), F.try_divide("others_survivors", "others")
    return out.select(
        "cutoff",
        "older",
        "older_survivors",
        older_rate.alias("older_survival_rate"),
        "others",
        "others_survivors",
        others_rate.alias("others_survival_rate"),
        (older_rate - others_rate).alias("rate_difference"),
    )


def older_than_group_means(df: DataFrame, by: tuple[str, ...] = ("Pclass", "Sex"), value: str = "Age", flag: str = "Survived") -> DataFrame:
    """For the mean age of every group, how many of all passengers are older, and how many of those survived.

    Many thresholds at once: ages are counted first, and only distinct ages are joined with
    the means below them.  A group without ages has no mean and no row.
    """
    ages = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col(flag) == 1).alias("_s"))
    means = df.groupBy(*by).agg(F.avg(value).alias("mean_age")).where("mean_age is not null")
    above = above_thresholds(ages, means, value, "mean_age").select(*by, "mean_age", "_n", "_s")
    # Every group counts once with nobody, so one without older passengers is kept.
    nobody = means.select(*by, "mean_age", F.lit(0).alias("_n"), F.lit(0).alias("_s"))
    return above.unionByName(nobody).groupBy(*by, "mean_age").agg(F.sum("_n").alias("older"), F.sum("_s").alias("older_survivors"))


# --- Welch's unequal-variance t-test -------------------------------------------------


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularised incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 3e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def regularized_beta(x: float, a: float, b: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or math.isnan(t) or math.isnan(dof) or dof <= 0:
        return None
    return regularized_beta(dof / (dof + t * t), dof / 2.0, 0.5)


@F.pandas_udf(DoubleType())
def _p_value(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided_p(a, b) if pd.notna(a) and pd.notna(b) else None for a, b in zip(t, dof)], dtype="float64")


def welch_test(df: DataFrame, value: str = "Age", flag: str = "Survived") -> DataFrame:
    """Welch's t-test of mean ``value`` between ``flag = 1`` and ``flag = 0``.

    Group sizes, means and sample variances come from one aggregate pass; the statistic
    and the Welch-Satterthwaite degrees of freedom are column expressions; only the
    p-value of the single result row is computed in Python.
    """
    v = F.col(value)
    one, zero = F.col(flag) == 1, F.col(flag) == 0
    stats = df.agg(
        F.count(F.when(one, v)).alias("survivors"),
        F.count(F.when(zero, v)).alias("non_survivors"),
        F.avg(F.when(one, v)).alias("mean_survivors"),
        F.avg(F.when(zero, v)).alias("mean_non_survivors"),
        F.var_samp(F.when(one, v)).alias("_v1"),
        F.var_samp(F.when(zero, v)).alias("_v0"),
    )
    n1, n0 = F.col("survivors").cast("double"), F.col("non_survivors").cast("double")
    s1, s0 = F.col("_v1") / n1, F.col("_v0") / n0
    se2 = s1 + s0
    ok = (F.col("survivors") >= 2) & (F.col("non_survivors") >= 2) & (se2 > 0)
    t = F.when(ok, (F.col("mean_survivors") - F.col("mean_non_survivors")) / F.sqrt(se2))
    dof = F.when(ok, se2 * se2 / (s1 * s1 / (n1 - 1) + s0 * s0 / (n0 - 1)))
    out = stats.select(
        "survivors", "non_survivors", "mean_survivors", "mean_non_survivors",
        t.alias("t_statistic"), dof.alias("degrees_of_freedom"),
    )
    return out.withColumn("p_value", _p_value("t_statistic", "degrees_of_freedom"))


def survival_hypothesis_judgement(test: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Accept or reject "survivors and non-survivors have about the same mean age".

    The claim is rejected when Welch's two-sided p-value is below ``alpha``.
    """
    decision = (
        F.when(F.col("p_value").isNull(), F.lit("undecided"))
        .when(F.col("p_value") < alpha, F.lit("reject"))
        .otherwise(F.lit("accept"))
    )
    return test.select(
        "mean_survivors",
        "mean_non_survivors",
        (F.col("mean_survivors") - F.col("mean_non_survivors")).alias("difference"),
        "t_statistic",
        "p_value",
        F.lit(float(alpha)).alias("alpha"),
        decision.alias("decision"),
    )


def survival_rates(passengers: DataFrame, by: tuple[str, ...] = ("Pclass", "Sex", "Embarked")) -> DataFrame:
    """Passengers, survivors and their share for every subset of the columns ``by``.

    ``grouped_by`` names the columns of a row's subset ('all' for none), which tells a
    null value from a subtotal.
    """
    named = [F.when(F.grouping(c) == 0, F.lit(c)) for c in by]
    survivors = F.sum((F.col("Survived") == 1).cast("long"))
    return (
        passengers.cube(*by)
        .agg(F.concat_ws(",", *named).alias("_names"), F.count(F.lit(1)).alias("passengers"), survivors.alias("survivors"))
        .select(
            F.when(F.col("_names") == "", "all").otherwise(F.col("_names")).alias("grouped_by"),
            *by,
            "passengers",
            "survivors",
            (F.col("survivors") / F.col("passengers")).alias("survival_rate"),
        )
    )


def age_report(people: DataFrame, fill: float = 23.0) -> DataFrame:
    """One row with every figure about ages: means, survivors' means and who is above them.

    ``people`` is read more than once and should be a stored table.
    """
    ages = people.agg(
        F.count(F.lit(1)).alias("passengers"),
        F.avg("Age").alias("mean_age"),
        imputed_mean("Age", fill).alias("imputed_mean_age"),
        F.avg(F.when(F.col("Survived") == 1, F.col("Age"))).alias("avg_age_survivors"),
        F.avg(F.when(F.col("Survived") == 0, F.col("Age"))).alias("avg_age_non_survivors"),
    )
    above = people.where(F.col("Age") > people.agg(imputed_mean("Age", fill)).scalar())
    return ages.withColumn("above_mean", above_mean(people).agg(F.count(F.lit(1))).scalar()).withColumn(
        "above_imputed_mean", above.agg(F.count(F.lit(1))).scalar()
    )
