"""Text counts against plain Python, and learned rules on held-out labels."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_root
from wordloom.llm.quality_rules import Condition, as_expression, count_texts, document_quality, judge_quality, learn_rules, learned_rules, toxic_stems


def directly(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_counts(spark):
    rng = random.Random(4)
    texts = [None, "", "\n", "a", "a\na\n a\na", "é\r\né\r\né", "x " * 30, "\n\nb|b\n", "a b c d e a b c d e", "a b c d e f"]
    texts += ["".join(rng.choice("ab  \n\r#é|") for _ in range(rng.randrange(120))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string").repartition(3)
    got = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in count_texts(docs).collect()}
    assert got == {i: directly(t) for i, t in enumerate(texts)}
    assert count_texts(docs.limit(0)).count() == 0


def test_rules_find_a_conjunction(spark):
    rng = np.random.default_rng(0)
    table = {"words": rng.uniform(0, 1, 3000), "digits": rng.uniform(0, 1, 3000)}
    bad = (table["words"] > 0.7) & (table["digits"] < 0.4)
    rules = learn_rules(table, bad)
    covered = np.any([np.logical_and.reduce([c.holds(table) for c in r]) for r in rules], axis=0)
    assert (covered == bad).mean() > 0.97
    assert learn_rules(table, bad & False) == []
    assert spark.range(1).select(as_expression([]).alias("kept")).first().kept


def test_labels_are_optional(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k"), (2, None), (None, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(9, 0), (1, None)], "doc_id long, quality int")
    stems, rules = learned_rules(docs, labels)
    assert (stems, rules) == ([], [])
    assert {r.doc_id: r.kept for r in judge_quality(count_texts(docs), rules).collect()} == {1: True, 2: False, None: False}


def test_rules_that_share_a_measure_on_texts_without_words(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "one two three four five six seven eight nine ten 11")], "doc_id long, text string")
    between = (Condition("digits", True, 0.01), Condition("digits", False, 0.9))
    for rules in ([between], [between[:1], between[1:]], [(*between, Condition("capitals", False, 0.5))]):
        judged = judge_quality(count_texts(docs), rules).collect()
        assert {r.doc_id: (r.base_failed, r.kept) for r in judged} == {1: (True, False), 2: (True, False), 3: (False, False)}


def test_whole_documents(spark, sf_mid):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    verdicts = document_quality(spark, sf_mid)
    for r in verdicts.collect():
        assert tuple(r[c] for c in COLUMNS) == directly(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_toxic_stems(spark):
    # Made-up words: "grumb..." marks toxic texts, "plain" occurs in both kinds.
    rows = [(f"Plain GRUMB{end} é{i}" if i % 2 else f"plain grum {i}", i % 2 == 1) for i in range(40) for end in ("le", "ling")]
    labelled = spark.createDataFrame([*rows, (None, True), ("", False)], "text string, toxic boolean")
    stems = toxic_stems(labelled)
    assert stems == ["grumbl"]
    texts = spark.createDataFrame([("Grumble, grumbler! ungrumble",), (None,), ("grumb",)], "text string")
    assert [r.n_marked_words for r in count_texts(texts, stems).collect()] == [2, 0, 0]


def test_held_out_labels(spark):
    """Rules learned from part of the labels keep clean documents of the others and reject poor and toxic ones."""
    docs, labels = (spark.read.parquet(os.path.join(data_root(), "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    stems, rules = learned_rules(docs, labels.where(~held_out))
    judged = judge_quality(count_texts(docs, stems), rules).join(labels.where(held_out), "doc_id").where("not base_failed")
    shares = judged.groupBy("quality", "toxic").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {(r.quality, r.toxic): r.kept for r in shares}
    assert kept[1, 0] > 0.99 and kept[0, 0] < 0.05
    assert kept[1, 1] < 0.15  # stems of the rarer languages have few labelled texts at this size
