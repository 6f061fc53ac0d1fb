"""Periodic runs against a search of every start and period."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from wordloom.llm.periodic_runs import collapse_periodic_runs, periodic_runs, recurring_segments
from wordloom.llm.words import split_words


def plainly(words, least=24):
    """All runs as (start, length, period), by trying every lag at every word."""
    n, runs = len(words), []
    for q in range(1, n // 3 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(least, 3 * q):
                run = words[start : end + q]
                if not any(all(run[i] == run[i + d] for i in range(len(run) - d)) for d in range(1, q)):
                    runs.append((start, end + q - start, q))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = random.Random(4)
    texts = [None, "", " \n", "a", "a " * 23, "a " * 24, "a b " * 12, ("x " + "y " * 30) * 4, "a b c d e f g h i " * 3]
    for _ in range(150):
        words = []
        while len(words) < rng.choice([30, 90, 250]):
            unit = [rng.choice("abcdefgh"[: rng.choice([2, 3, 8])]) for _ in range(rng.choice([1, 2, 5, 9, 17, 33]))]
            words += unit * rng.choice([1, 1, 3, 4, 7]) + unit[: rng.randrange(len(unit))]
            if rng.random() < 0.4:
                words.append(str(rng.random()))
        texts.append(" ".join(words))
    return texts


def test_runs_match_a_full_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, runs string").repartition(3)
    total = 0
    for row in collapse_periodic_runs(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = plainly(words)
        total += len(runs)
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed_text == collapsed(words, runs)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (tuple(row.strongest) if row.strongest else None) == best
    assert total > 100


def test_other_limits():
    words = split_words(pa.array(["a b c a b c a b c", "q q q q", "a b a b a b a b x"]))
    assert [part.tolist() for part in periodic_runs(words, 4, 3)] == [[0, 9, 13], [9, 4, 8], [3, 1, 2]]
    assert [part.tolist() for part in periodic_runs(words, 8, 4)] == [[13], [8], [2]]


def test_prose_leaves_no_segments():
    """A long made-up text without repeats falls apart, one of a few words in any order survives."""
    rng = random.Random(1)
    prose = " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(200_000))
    begin, end = recurring_segments(split_words(pa.array([prose])))
    assert (end - begin).sum() < 2_000
    shuffled = split_words(pa.array([" ".join(rng.choice("abc") for _ in range(300_000))]))
    start, length, period = periodic_runs(shuffled)
    assert (length >= 24).all() and (period <= 8).all()


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert collapse_periodic_runs(docs).count() == 0
