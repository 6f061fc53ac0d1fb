"""The pairing operator equals a brute-force walk over the corpus, for any bucketing."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wordloom.functions import tokens as T
from wordloom.operators.sequence import consecutive_pairs, prefix_sum

WORDS = ["alpha", "beta", "gamma", "delta", "12", "x", "", "Zeta", "7"]


def _java_split(text):
    if text is None:
        return []
    if text == "":
        return [""]
    stripped = text.rstrip(" ")
    return [] if stripped == "" else stripped.split(" ")


def _expected(rows, pattern_ok, scoped):
    seq = {}
    for line_id, scope, text in sorted(set(rows), key=lambda r: r[0]):
        key = scope if scoped else None
        seq.setdefault(key, []).extend(t for t in _java_split(text) if pattern_ok(t))
    out = Counter()
    for toks in seq.values():
        out.update(zip(toks, toks[1:]))
    return out


def _random_rows(rng, n):
    rows = []
    line_id = 0
    for i in range(n):
        line_id += rng.choice([1, 1, 3])
        k = rng.randint(0, 5)
        text = None if rng.random() < 0.05 else " ".join(rng.choice(WORDS) for _ in range(k))
        if rng.random() < 0.1:
            text = (text or "") + "  "
        rows.append((line_id, f"f{(i * 3) // n}", text))
    # copies of some lines: identical rows delivered twice
    rows += [r for r in rows if rng.random() < 0.1]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("bucket_size,levels", [(1, 0), (2, 1), (4, 1), (2, 2), (4096, 1)])
@pytest.mark.parametrize("scoped", [False, True])
def test_pairs_match_brute_force(spark, bucket_size, levels, scoped):
    rng = random.Random(bucket_size * 10 + levels + scoped)
    rows = _random_rows(rng, 120)
    # made-up lines for the test
    df = spark.createDataFrame(rows, "line_id long, file string, text string").repartition(5)
    tokens = T.class_filter(T.space_tokens(F.col("text")), T.WORD_PATTERN)
    pairs = consecutive_pairs(df, tokens, "line_id", ["file"] if scoped else [], bucket_size, True, levels)
    got = Counter((r[0], r[1]) for r in pairs.collect())
    expected = _expected(rows, lambda t: t.isascii() and t.isalpha(), scoped)
    assert got == expected


def test_pairs_of_raw_tokens_break_on_empty_tokens(spark):
    # made-up lines: "5 \ncats" pairs, "5\n\ncats" does not
    rows = [(1, "5 "), (2, "cats"), (10, "5"), (11, ""), (12, "cats"), (20, "5"), (21, "   "), (22, "cats")]
    df = spark.createDataFrame(rows, "line_id long, text string")
    pairs = consecutive_pairs(df, T.space_tokens(F.col("text")), bucket_size=2)
    got = Counter((r[0], r[1]) for r in pairs.collect())
    assert got[("5", "cats")] == 2
    assert got[("", "cats")] == 1


@pytest.mark.parametrize("bucket_size", [1, 2, 8])
def test_prefix_sum(spark, bucket_size):
    rows = [(i, "a" if i % 3 else "b", i % 5) for i in range(40)]
    df = spark.createDataFrame(rows, "o long, s string, v long")
    out = prefix_sum(df, "v", "o", ["s"], out_col="p", bucket_size=bucket_size).collect()
    got = {r["o"]: r["p"] for r in out}
    for s in ("a", "b"):
        run = 0
        for o, s2, v in rows:
            if s2 == s:
                assert got[o] == run
                run += v


@pytest.mark.parametrize("bucket_size", [1, 2, 8, 4096])
def test_adjacent_number_words_match_brute_force(spark, bucket_size):
    from wordloom.operators.cooccurrence import adjacent_number_words

    rng = random.Random(bucket_size)
    # made-up lines of numbers, words and other tokens
    vocab = ["12", "007", "cats", "Dogs", "x1", "", "3.5", "and"]
    rows, line_id = [], 0
    for _ in range(150):
        line_id += rng.choice([1, 2])
        k = rng.randint(0, 4)
        text = None if rng.random() < 0.05 else " ".join(rng.choice(vocab) for _ in range(k))
        rows.append((line_id, text))
    rows += rows[:10]
    seq = []
    for _, text in sorted(set(rows), key=lambda r: r[0]):
        seq.extend(_java_split(text))
    expected = Counter(
        (a, b) for a, b in zip(seq, seq[1:]) if a.isdigit() and a.isascii() and b.isascii() and b.isalpha()
    )
    df = spark.createDataFrame(rows, "line_id long, text string").repartition(4)
    got = Counter({(r[0], r[1]): r[2] for r in adjacent_number_words(df, bucket_size=bucket_size).collect()})
    assert got == expected


@pytest.mark.parametrize("bucket_size", [1, 8, 4096])
def test_skipping_number_words_match_brute_force(spark, bucket_size):
    from wordloom.operators.cooccurrence import skipping_number_words

    rng = random.Random(bucket_size)
    # made-up lines of numbers, words and other tokens
    vocab = ["12", "007", "cats", "Dogs", "x1", "", "3.5", "and", "\t", "é", "4\n", "b\nc"]
    rows = [(i * rng.choice([1, 2]) + 1000 * i, None if rng.random() < 0.05 else " ".join(rng.choice(vocab) for _ in range(rng.randint(0, 7)))) for i in range(250)]
    expected, pending = Counter(), None
    for _, text in sorted(rows):
        for token in _java_split(text):
            if token.isascii() and token.isdigit():
                pending = token
            elif token.isascii() and token.isalpha():
                expected[pending, token] += pending is not None
                pending = None
    df = spark.createDataFrame(rows + rows[:20], "line_id long, text string").repartition(4)
    got = Counter({(r[0], r[1]): r[2] for r in skipping_number_words(df, bucket_size=bucket_size).collect()})
    assert got == +expected
