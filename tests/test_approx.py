"""Estimates stay within their stated error of exact counts computed by Spark."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from wordloom.operators import cooccurrence as C
from wordloom.operators import frequency as Fq
from wordloom.operators import passengers as Px
from wordloom.plans import corpus as P
from wordloom.plans import tables as T
from wordloom.sources import tables


def _exact_words(spark, folder):
    lines = tables.corpus_lines(spark, folder, columns=["text"])
    return {r["token"]: r["count"] for r in Fq.word_counts(lines).collect()}


def test_approx_top_words_error_bounds(spark, sf_mid):
    exact = _exact_words(spark, sf_mid)
    n = sum(exact.values())
    k = 100
    got = P.approx_top_words(spark, sf_mid, k=k, capacity=2000).collect()
    assert len(got) == min(k, len(exact))
    for r in got:
        assert abs(r["estimated_count"] - exact[r["token"]]) <= 0.001 * n
    kth = sorted(exact.values(), reverse=True)[k - 1]
    returned = {r["token"] for r in got}
    for token, c in exact.items():
        if c > kth + 0.002 * n:
            assert token in returned
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))


def test_approx_frequent_pairs_error_bounds(spark, sf_mid):
    lines = tables.corpus_lines(spark, sf_mid, columns=["text"], dedupe=False)
    exact = {
        (r[0], r[1]): r[2]
        for r in C.count_pairs(C.pair_occurrences(lines, C.T.WORD_PATTERN, False)).collect()
    }
    m = sum(exact.values())
    min_count = 100
    got = {(r[0], r[1]): r[2] for r in P.approx_frequent_pairs(spark, sf_mid, min_count=min_count).collect()}
    for pair, est in got.items():
        assert abs(est - exact[pair]) <= 0.001 * m
        assert exact[pair] >= min_count - 0.001 * m
    for pair, c in exact.items():
        if c >= min_count + 0.001 * m:
            assert pair in got


def test_approx_vocabulary_within_five_percent(spark, sf_mid):
    lines = tables.corpus_lines(spark, sf_mid, columns=["text", "shard"])
    exact = {
        r[0]: r[1]
        for r in Fq.count_tokens(lines, C.T.KEPT_PATTERN, lower=True, by=["shard"])
        .groupBy("shard")
        .agg(F.count(F.lit(1)))
        .collect()
    }
    got = {r[0]: r[1] for r in P.approx_vocabulary_by_shard(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for shard, n in exact.items():
        assert abs(got[shard] - n) <= 0.05 * n


def test_approx_age_quantiles_rank_error(spark, sf_mid):
    ages = sorted(
        r["Age"] for r in tables.passengers(spark, sf_mid, ["Age"]).where(F.col("Age").isNotNull()).collect()
    )
    n = len(ages)
    got = {r["quantile"]: r["age"] for r in T.approx_age_quantiles(spark, sf_mid).collect()}
    assert sorted(got) == [0.25, 0.5, 0.75]
    for q, age in got.items():
        target = math.ceil(q * n)
        ranks = [i + 1 for i, a in enumerate(ages) if a == age]
        assert ranks, "the estimate must be one of the ages"
        assert min(abs(r - target) for r in ranks) <= 0.01 * n, (q, age, target, ranks[:3], got)


def test_welch_test_against_direct_formula(spark, sf_mid):
    pax = tables.passengers(spark, sf_mid, ["Survived", "Age"]).where(F.col("Age").isNotNull()).collect()
    g1 = [r["Age"] for r in pax if r["Survived"] == 1]
    g0 = [r["Age"] for r in pax if r["Survived"] == 0]

    def mv(x):
        m = sum(x) / len(x)
        return m, sum((a - m) ** 2 for a in x) / (len(x) - 1)

    (m1, v1), (m0, v0) = mv(g1), mv(g0)
    se2 = v1 / len(g1) + v0 / len(g0)
    t = (m1 - m0) / math.sqrt(se2)
    dof = se2**2 / ((v1 / len(g1)) ** 2 / (len(g1) - 1) + (v0 / len(g0)) ** 2 / (len(g0) - 1))
    row = T.survivor_age_test(spark, sf_mid).first()
    assert row["survivors"] == len(g1) and row["non_survivors"] == len(g0)
    assert row["t_statistic"] == pytest.approx(t, rel=1e-9)
    assert row["degrees_of_freedom"] == pytest.approx(dof, rel=1e-9)
    try:
        from scipy import stats
    except ImportError:
        stats = None
    if stats is not None:
        assert row["p_value"] == pytest.approx(2 * stats.t.sf(abs(t), dof), rel=1e-6)
    assert 0.0 <= row["p_value"] <= 1.0


@pytest.mark.parametrize("t,dof,p", [(0.0, 10.0, 1.0), (2.228138851986274, 10.0, 0.05), (1.959963984540054, 1e7, 0.05)])
def test_t_distribution_p_values(t, dof, p):
    assert Px.t_two_sided_p(t, dof) == pytest.approx(p, rel=1e-6)


def test_survival_model_quality(spark, sf_mid, scratch):
    scored = T.survival_model(spark, sf_mid, out=scratch)
    q = spark.read.parquet(f"{scratch}/model/../quality").first()
    assert scored.count() == q["held_out"]
    probs = [r[0] for r in scored.select("probability").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert q["auc"] >= 0.7
    assert abs(q["mean_probability"] - q["survival_rate"]) <= 0.05
