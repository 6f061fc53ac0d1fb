"""Removal of repeated passages against a direct search over all windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from wordloom.llm.repeated_passages import documents_without_repeats, remove_repeated_passages


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def directly(rows, n):
    seen = Counter()
    for _, text in rows:
        w = words(text)
        seen.update(tuple(w[i : i + n]) for i in range(len(w) - n + 1))
    out = []
    for doc, text in rows:
        w = words(text)
        gone = set()
        for i in range(len(w) - n + 1):
            if seen[tuple(w[i : i + n])] > 1:
                gone.update(range(i, i + n))
        out.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def odd_rows():
    """Made-up texts: copies, edited copies, shared passages, repeats within a text, odd rows."""
    rng = random.Random(5)
    draw = lambda n: [rng.choice("abcdefghijklmnop") + rng.choice("xyzéß") for _ in range(n)]
    base, passage = draw(120), draw(40)
    rows = [(1, " ".join(base)), (2, "\t".join(base)), (2, "\t".join(base)), (3, None), (4, ""), (None, " ".join(passage)), (5, "one")]
    for i in range(10, 60):
        text = list(base)
        for _ in range(rng.randrange(6)):
            text[rng.randrange(len(text))] = draw(1)[0]
        rows.append((i, " ".join(text[rng.randrange(30) :])))
    rows += [(i, " ".join(draw(rng.randrange(50)) + passage[rng.randrange(9) :] + draw(rng.randrange(50)))) for i in range(60, 90)]
    rows += [(90, " ".join(["same"] * 80)), (91, " ".join(passage * 2)), (92, " ".join(draw(34))), (92, " ".join(draw(50)))]
    return rows


def test_matches_direct_search(spark):
    rows = odd_rows()
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n_words int").repartition(3)
    for n, seed in ((35, 10), (12, 5)):
        got = [tuple(r) for r in remove_repeated_passages(docs, n, seed).collect()]
        assert Counter(got) == Counter(directly(rows, n))


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_documents(spark, sf_small):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in documents_without_repeats(spark, sf_small).collect()}
    assert got == {d: (n, gone, hashlib.sha256(t.encode()).hexdigest()) for d, n, gone, t in directly(rows, 35)}
