"""Language identification: codewords, held-out accuracy and odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.llm.language_id import codewords, identify, predict_languages, train


@pytest.mark.parametrize("n", [2, 3, 4, 7, 12])
def test_codewords_are_apart(n):
    code = codewords(n).astype(int)
    apart = (code.shape[1] - code @ code.T) // 2
    assert apart[~np.eye(n, dtype=bool)].min() >= max(1, code.shape[1] // 4)


def test_decoding_corrects_wrong_bits(spark):
    rows = [(w * 9, lang) for w, lang in [("the and ", "en"), ("der und ", "de"), ("les une ", "fr"), ("los una ", "es")]]
    model = train(spark.createDataFrame(rows, "text string, lang string"))
    for word, lang in zip(model.code.astype(float), model.languages):
        word[0] *= -0.5  # one classifier is wrong
        best, _, _ = model.decode(word[None] * 2, np.array([50]))
        assert model.languages[best[0]] == lang


def test_rare_languages_are_learned_and_copies_count_once(spark):
    """Made-up texts: one language has thirty texts among thousands, another thousands of copies of a misleading one."""
    rows = [(f"the and of {i} which that", "en") for i in range(3000)] + [(f"los una que por {i} vez los dos", "es") for i in range(30)]
    rows += [("the and of which that", "fr")] * 3000 + [(f"les une des {i} dans pour", "fr") for i in range(200)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = train(docs, sample=100)
    texts = spark.createDataFrame([("que los dos una vez",), ("dans les une pour des",), ("that and which the of",)], "text string")
    assert {r.text[:4]: r.lang_pred for r in identify(texts, model).collect()} == {"que ": "es", "dans": "fr", "that": "en"}


def test_decoding_takes_the_codeword_of_least_loss(spark):
    model = train(spark.createDataFrame([("aa bb", "a"), ("cc dd", "b"), ("ee ff", "c"), ("gg hh", "d")], "text string, lang string"))
    margins = np.random.default_rng(3).normal(size=(50, model.code.shape[1]))
    best, score, _ = model.decode(margins, np.full(50, 9))
    for row, found, share in zip(margins, best, score):
        loss = [sum(t * math.log1p(math.exp(-bit * 3 * m)) for bit, m, t in zip(word, row, model.trust)) for word in model.code.tolist()]
        assert found == loss.index(min(loss))
        assert math.isclose(share, math.exp(-min(loss)) / sum(math.exp(-x) for x in loss), rel_tol=1e-6)


def test_odd_rows(spark):
    labelled = spark.createDataFrame([("the and", "en"), ("der und", "de"), (None, "de"), ("x", None)], "text string, lang string")
    texts = [None, "", "12 !?", "the", "漢字", "und " * 9000]
    docs = spark.createDataFrame([(t, "zz", 5) for t in texts], "text string, lang string, score int")
    got = [(r.lang_pred, r.lang) for r in identify(docs, train(labelled)).orderBy(F.length("text").asc_nulls_first()).collect()]
    assert [g for g, _ in got].count("und") == 3 and got[-1] == ("de", "zz")
    nothing = train(labelled.limit(0))
    assert {r.lang_pred for r in identify(docs, nothing).collect()} == {"und"}
    assert identify(docs.limit(0), train(labelled)).count() == 0


def test_held_out_accuracy(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang", F.size(F.split("text", r"\s+")).alias("n"))
    found = predict_languages(spark, sf_mid).join(docs, "doc_id").where("held_out and lang is not null and n >= 5")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
