"""Near-duplicate groups against all pairs compared one by one."""

from __future__ import annotations

import random
import re

from wordloom.llm.components import connected_components
from wordloom.llm.near_duplicates import document_groups, near_duplicates


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def directly(rows):
    sets = {d: shingles(t) for d, t in rows}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {d: (len(sets[d]), find(d), find(d) == d) for d in ids}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    root = {}
    find = lambda x: x if root.setdefault(x, x) == x else find(root[x])
    for a, b in links:
        x, y = find(a), find(b)
        root[max(x, y)] = min(x, y)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert got == {x: find(x) for x in linked}


def test_matches_all_pairs(spark):
    rng = random.Random(11)
    draw = lambda n: [rng.choice("abcdefgh") + rng.choice("rstuvwxyz") for _ in range(n)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "One  TWO"), (6, "one two three")]
    for family in range(12):
        base = draw(rng.choice([6, 30, 120]))
        for i in range(rng.choice([2, 8, 40])):
            text = list(base)
            for _ in range(rng.randrange(5)):
                text[rng.randrange(len(text))] = draw(1)[0]
            rows.append((family * 100 + i + 10, " ".join(text)))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n long").repartition(3)
    assert result(near_duplicates(docs)) == directly(rows)


def test_pairs_among_many_looser_relatives(spark, monkeypatch):
    """Made-up pages with one long boilerplate; only the two copies of a page belong together."""
    rng = random.Random(5)
    draw = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    boilerplate, rows = draw(200), []
    for page in range(150):
        own = draw(9)
        rows += [(i, " ".join(boilerplate + own + draw(33))) for i in (page, 1000 + page)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = directly(rows)
    assert sum(kept for _, _, kept in expected.values()) == 150
    assert result(near_duplicates(docs)) == expected
    monkeypatch.setattr("wordloom.llm.near_duplicates.BLOCK_TEXTS", 40)
    assert result(near_duplicates(docs)) == expected


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, None)], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (None, 0, None, True), (None, 1, 1, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_whole_documents(spark, sf_small):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    assert result(document_groups(spark, sf_small)) == directly(rows)
