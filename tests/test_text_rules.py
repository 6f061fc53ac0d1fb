"""Token rules and the corpus jobs on small hand-made documents with awkward spacing."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from wordloom.functions import tokens as T
from wordloom.operators import articles as A
from wordloom.operators import cooccurrence as C
from wordloom.operators import frequency as Fq

# Made-up lines: punctuation, case, a tab, a double space, a trailing space, a blank line.
LINES = [
    (1, "AA", "The quick brown, quick brown"),
    (2, "AA", "foxes 12 (odd) years 1999"),
    (3, "AB", "and 7 8 days"),
    (4, "AB", ""),
    (5, "AB", "42  hours quick\tbrown "),
    (6, "AC", "... ---"),
    (7, "AD", "Quick brown quick"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "line_id long, shard string, text string").repartition(3)


def _counts(df, *cols):
    return {tuple(r[c] for c in cols[:-1]) if len(cols) > 2 else r[cols[0]]: r[cols[-1]] for r in df.collect()}


@pytest.mark.parametrize(
    "text,expected",
    [
        ("", [""]),
        ("   ", []),
        (" a  b  ", ["", "a", "", "b"]),
        ("a\tb c", ["a\tb", "c"]),
        (None, []),
    ],
)
def test_space_tokens_follow_java_split(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(T.space_tokens(F.col("t")).alias("a")).first()["a"]
    assert got == expected


@pytest.mark.parametrize(
    "text,expected",
    [(" a\tb \n", ["", "a", "b"]), ("", [""]), ("\t \t", []), ("word 12", ["word", "12"])],
)
def test_whitespace_tokens(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(T.whitespace_tokens(F.col("t")).alias("a")).first()["a"]
    assert got == expected


def test_token_classes_reject_rather_than_clean(spark):
    df = spark.createDataFrame([(t,) for t in ["brown", "brown,", "café", "Brown", "12", "007", "1.5", "quick\n"]], "t string")
    kept = {r["t"] for r in df.where(T.is_kept(F.lower("t"))).collect()}
    words = {r["t"] for r in df.where(T.is_word("t")).collect()}
    numbers = {r["t"] for r in df.where(T.is_number("t")).collect()}
    assert kept == {"brown", "Brown", "12", "007"}
    assert words == {"brown", "Brown"}
    assert numbers == {"12", "007"}


def test_token_counts(lines):
    got = _counts(Fq.token_counts(lines), "token", "count")
    assert got == {"quick": 4, "brown": 2, "12": 1, "1999": 1, "42": 1, "foxes": 1, "hours": 1, "years": 1}


def test_frequent_words_threshold_is_inclusive(lines):
    assert _counts(Fq.frequent_words(lines, 2), "token", "count") == {"quick": 3, "brown": 2}


def test_ranked_words_split_on_tabs(lines):
    got = [(r["token"], r["count"], r["position"]) for r in Fq.ranked_words(lines).orderBy("position").collect()]
    assert [t for t, _, _ in got] == ["years", "hours", "foxes", "days", "and", "The", "Quick", "brown", "quick"]
    assert got[-2:] == [("brown", 3, 8), ("quick", 4, 9)]


def test_top_words_tie_break(lines):
    got = [(r["token"], r["count"], r["rank"]) for r in Fq.top_words(lines, 3).orderBy("rank").collect()]
    assert got == [("quick", 3, 1), ("brown", 2, 2), ("Quick", 1, 3)]


def test_token_pairs_corpus_scope(lines):
    got = Counter({k: v for k, v in _counts(C.token_pair_counts(lines), "first_token", "second_token", "count").items()})
    assert got == Counter(
        {
            ("quick", "brown"): 2,
            ("quick", "quick"): 1,
            ("brown", "foxes"): 1,
            ("foxes", "12"): 1,
            ("12", "years"): 1,
            ("years", "1999"): 1,
            ("1999", "42"): 1,
            ("42", "hours"): 1,
            ("hours", "quick"): 1,
            ("brown", "quick"): 1,
        }
    )


def test_word_pairs_scopes(lines):
    corpus = set(_counts(C.frequent_pairs(lines, 1), "first_token", "second_token", "count"))
    assert ("years", "and") in corpus and ("hours", "Quick") in corpus
    per_shard = set(_counts(C.frequent_pairs(lines, 1, scope_cols=["shard"]), "first_token", "second_token", "count"))
    assert per_shard == corpus - {("years", "and"), ("hours", "Quick")}


def test_number_word_rules(lines):
    skip = set(_counts(C.skipping_number_words(lines), "number", "word", "count"))
    adjacent = set(_counts(C.adjacent_number_words(lines), "number", "word", "count"))
    assert skip == {("12", "years"), ("1999", "and"), ("8", "days"), ("42", "hours")}
    assert adjacent == {("1999", "and"), ("8", "days")}


@pytest.mark.parametrize(
    "texts,found",
    [(["5 ", "cats"], True), (["5", " ", "cats"], True), (["5", "", "cats"], False), (["5", " cats"], False)],
)
def test_adjacent_rule_and_java_split_edges(spark, texts, found):
    df = spark.createDataFrame(list(enumerate(texts)), "line_id long, text string")
    got = set(_counts(C.adjacent_number_words(df), "number", "word", "count"))
    assert (("5", "cats") in got) == found
    assert ("5", "cats") in set(_counts(C.skipping_number_words(df), "number", "word", "count"))


def test_neighbour_stripes_keep_every_centre(lines):
    stripes = {r["token"]: dict(r["stripe"]) for r in C.neighbour_stripes(lines).collect()}
    assert len(stripes) == 19
    assert stripes[""] == {"42": 1, "hours": 1}
    assert stripes["brown"] == {"quick": 3}
    assert stripes["brown,"] == {"quick": 2}
    assert stripes["quick\tbrown"] == {"hours": 1}
    assert stripes["..."] == {} and stripes["42"] == {}
    long_form = {}
    for r in C.neighbour_counts(lines).collect():
        long_form.setdefault(r["token"], {})[r["neighbour"]] = r["count"]
    assert long_form == {k: v for k, v in stripes.items() if v}


def test_token_counts_drop_copies_of_lines(spark):
    rows = [(1, "Quick quick 12"), (2, "Quick quick 12"), (1, "Quick quick 12"), (3, None), (4, ""), (4, ""), (5, " - ")]
    lines = spark.createDataFrame(rows, "line_id long, text string").repartition(3)
    assert _counts(Fq.token_counts(lines, dedupe=True), "token", "count") == {"quick": 4, "12": 2}
    assert _counts(Fq.token_counts(lines), "token", "count") == {"quick": 6, "12": 3}


def test_article_keywords_of_odd_articles(spark):
    # Article 3 has no token to count, article 4 no text and no title; the last line belongs to none.
    rows = [(1, "Shared apple apple"), (1, "apple"), (2, "shared 12"), (3, "a b"), (4, None), (None, "apple shared")]
    lines = spark.createDataFrame(rows, "article_id long, text string")
    titles = spark.createDataFrame([(1, "One"), (2, None), (9, "Nine")], "article_id long, title string")
    got = {tuple(r) for r in A.article_keywords(lines, titles, k=2).collect()}
    assert got == {
        (1, "One", 1, "apple", 3, 1, 4.158883),
        (1, "One", 2, "shared", 1, 2, 0.693147),
        (2, None, 1, "12", 1, 1, 1.386294),
        (2, None, 2, "shared", 1, 2, 0.693147),
    }
    assert A.article_keywords(lines.where("false"), titles).count() == 0


def test_cumulative_words_over_shards(lines):
    got = {(r[0], r[1]): r[2] for r in Fq.cumulative_frequent_words(lines, 2).collect()}
    assert got == {("AA", "quick"): 2, ("AB", "quick"): 2, ("AC", "quick"): 2, ("AD", "quick"): 3, ("AD", "brown"): 2}


def test_vocabulary_growth(lines):
    got = [tuple(r) for r in Fq.vocabulary_growth(lines).orderBy("through_shard").collect()]
    assert got == [("AA", 6, 6), ("AB", 2, 8), ("AC", 0, 8), ("AD", 0, 8)]


def test_split_scope_resets_pairs_per_split(spark):
    # made-up file of four 8-byte lines (7 letters and a line feed): with 20-byte
    # splits, the lines starting at bytes 0, 8 and 16 form split 0, the last one split 1
    words = ["alphaaa", "bravooo", "charlie", "deltaaa"]
    rows = [(i + 1, "AA", "f", i + 1, w) for i, w in enumerate(words)]
    df = spark.createDataFrame(rows, "line_id long, shard string, file_name string, line_no int, text string")
    whole = set(_counts(C.split_scope_pair_counts(df, split_bytes=1 << 20), "first_token", "second_token", "count"))
    split = set(_counts(C.split_scope_pair_counts(df, split_bytes=20), "first_token", "second_token", "count"))
    assert whole == {("alphaaa", "bravooo"), ("bravooo", "charlie"), ("charlie", "deltaaa")}
    assert split == {("alphaaa", "bravooo"), ("bravooo", "charlie")}
