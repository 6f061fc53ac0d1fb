"""Benchmark questions in documents: verbatim, with other values, and look-alikes; all texts are made up."""

from __future__ import annotations

import re

from wordloom.llm.decontamination import benchmark_leaks, contaminated_passages

ITEM = "A train leaves the old station with 40 people and meets Anna after 12 km, then Anna leaves with 40 people again. How many are left on it?"


def found(spark, texts, items=((7, ITEM),)):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    return {r.doc_id: r.changed_slots for r in contaminated_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}


def test_templates(spark):
    other = ITEM.replace("40", "55").replace("Anna", "Bert").replace("12 km", "9 miles")
    mixed = ITEM.replace("40", "55", 1)  # one value of the question became two, but the 20 words after it are verbatim
    texts = [ITEM, f"So: {other} Yes.", mixed, "nothing of the kind is in here at all, not even a word of it", None, "", ITEM[:40]]
    assert found(spark, texts) == {0: 0, 1: 6, 2: 1}
    assert found(spark, ["x", None], [(1, None), (2, "short"), (None, "")]) == {}


def test_values_decide_per_stretch(spark):
    item = "They put 5 red and 3 blue balls in a bag, take 5 balls out, add 3 new ones and count 5 again."
    merged = item.replace("5", "4").replace("3", "4")  # two values of the question became one
    assert found(spark, [merged], [(1, item)]) == {0: 5}
    same = item.replace("3", "5")  # one value five times, which becomes five values
    mixed = "They put 1 red and 2 blue balls in a bag, take 3 balls out, add 4 new ones and count 6 again."
    assert found(spark, [mixed, same], [(1, same)]) == {1: 0}


def test_names_that_open_sentences(spark):
    item = "Tom has 5 apples. Anna has 3 pears. Ben has 7 plums."
    renamed = "Maria has 6 apples. John has 9 pears. Eve has 2 plums."
    inside = "We know that Maria has 6 apples, John has 9 pears, Eve has 2 plums."
    other = "Maria sold 6 apples. John found 9 pears. Eve lost 2 plums."
    assert found(spark, [item, renamed, inside, other, item.lower()], [(1, item)]) == {0: 0, 1: 6, 2: 6, 4: 0}


def test_whole_documents(spark, sf_mid):
    read = lambda t, i: {r[i]: re.findall(r"\S+", r.text) for r in spark.read.parquet(f"{sf_mid}/{t}.parquet").collect()}
    docs, items = read("documents", "doc_id"), read("benchmark", "item_id")
    grams = lambda w, n: {tuple(w[i : i + n]) for i in range(len(w) - n + 1)}
    whole = {tuple(w[:13]): i for i, w in items.items()}
    planted = {d for d, w in docs.items() if grams(w, 13) & whole.keys()}
    leaks = {r.doc_id for r in benchmark_leaks(spark, sf_mid).collect()}
    assert planted and planted <= leaks
    common = set().union(*(grams(w, 8) for w in items.values()))
    assert all(grams(docs[d], 8) & common for d in leaks)


def test_short_and_number_heavy_items(spark):
    """Made-up questions that have no telling template are found word for word."""
    total = "Add 12, 7, 9.5, 31, 8, 44, 2, 19, 63, 5, 70, 11, 28, 90, 6, 3, 15 and 21"
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, total), (3, "Who?"), (4, None)], "item_id int, text string")
    other = total.replace("9.5", "95").replace("63", "64").replace("44", "45").replace("90", "91")
    texts = ["He asked: what is the Capital of France? Paris.", f"Sums. {total}.", other, "What is the capital of Spain?", "who?", "", None]
    docs = spark.createDataFrame([*enumerate(texts), (1, texts[1]), (None, texts[0])], "doc_id int, text string")
    found = contaminated_passages(docs, items).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 2, 6, 0), (1, 2, 1, 20, 0)]
