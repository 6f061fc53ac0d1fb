"""Spelling variants against all pairs of words compared letter by letter."""

from __future__ import annotations

import random
import re
from collections import Counter

from wordloom.llm.spelling import near_words, spelling_variants, word_frequencies


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plainly(counts):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


def made_up_words():
    rng = random.Random(9)
    words = {"aaaaa", "aaaaaa", "aaaaab", "baaaaa", "ababab", "bababa", "étésû", "étesû", "naive", "naïve"}
    for _ in range(60):
        word = [rng.choice("abcé") for _ in range(rng.randrange(5, 9))]
        for _ in range(rng.randrange(8)):
            at = rng.randrange(len(word))
            word[at : at + rng.randrange(2)] = rng.choice(["", "a", "b", "é"])
            if len(word) >= 5:
                words.add("".join(word))
    return {w: rng.choice([3, 3, 4, 6, 7, 12, 30, 31, 100, 400]) for w in words}


def test_variants_match_all_pairs(spark):
    counts = made_up_words()
    words = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n int").repartition(4)
    rows = [tuple(r) for r in spelling_variants(words).collect()]
    assert len(rows) == len(counts) and set(rows) == plainly(counts)
    assert any(form and form != root for _, form, root, *_ in rows)
    pairs = [(r.word, r.near) for r in near_words(words.where("word is not null")).collect()]
    assert Counter(pairs) == Counter((a, b) for a in counts for b in counts if one_apart(a, b))


def test_word_frequencies(spark):
    texts = ["Hello hello HELLO, four four four", "École École école École x-ray", None, "", "under_score under9score under score", "long" * 5000]
    docs = spark.createDataFrame([(t, "w") for t in texts * 1], "text string, word string")
    expected = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    got = {r.word: r.n for r in word_frequencies(docs).collect()}
    assert got == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}
    assert {"hello", "École", "under", "score"} == set(got)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("a b",)], "text string")
    assert spelling_variants(word_frequencies(docs)).count() == 0
