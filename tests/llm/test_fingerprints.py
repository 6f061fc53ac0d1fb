"""Fingerprint groups against all pairs of fingerprints compared one by one."""

from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64_intdigest

from wordloom.llm.fingerprints import document_fingerprints, fingerprint, fingerprint_groups, linked_fingerprints


def plainly(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance=4):
    """The least member of every component, by comparing all pairs."""
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    ordered = sorted(root)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1 :]:
            if (a ^ b).bit_count() <= distance and find(a) != find(b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {p: find(p) for p in root}


def directly(rows):
    prints = [plainly(text) for _, text in rows]
    root, least = components(prints), {}
    for (doc, _), p in zip(rows, prints):
        least[root[p]] = min(doc, least.get(root[p], doc))
    return sorted((doc, f"{p:016x}", least[root[p]]) for (doc, _), p in zip(rows, prints))


def test_fingerprint():
    long_text = " ".join(f"word{i % 977}" for i in range(70_000))
    for text in [None, "", " \n", "one", "One two\tTHREE", "ÄB cd ef gh ij", "a b c d " * 50, long_text]:
        assert fingerprint(text) == plainly(text)


@pytest.mark.parametrize("block", [4096, 5])
def test_every_link_within_the_distance(spark, monkeypatch, block):
    """Chains and crowds of made-up fingerprints, with differences on every split of the bits."""
    monkeypatch.setattr("wordloom.llm.fingerprints.BLOCK", block)
    rng = random.Random(2)
    prints = {0, 2**64 - 1}
    for centre in (rng.getrandbits(64) for _ in range(60)):
        prints.add(centre)
        for _ in range(6):
            centre ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5])))
            prints.add(centre)
    crowd = rng.getrandbits(64)
    prints |= {crowd ^ sum(1 << b for b in rng.sample(range(0, 64, 5), rng.randrange(1, 6))) for _ in range(150)}
    signed = lambda p: p - 2**64 if p >= 2**63 else p
    found = {r.node: r.root for r in linked_fingerprints(spark.createDataFrame([(signed(p),) for p in prints], "print long")).collect()}
    groups, expected = {}, {}
    for p in prints:
        groups.setdefault(found.get(signed(p), signed(p)), set()).add(p)
    for p, r in components(prints).items():
        expected.setdefault(r, set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_odd_rows(spark):
    rows = [(3, "a b c d e"), (3, "a b c d e"), (5, "A B C D E"), (7, None), (6, " "), (None, "a b c d e"), (None, "x y")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, print string, root int")
    got = sorted(((r.doc_id, r.component_id) for r in fingerprint_groups(docs).collect()), key=str)
    assert got == sorted([(3, 3), (3, 3), (5, 3), (7, 6), (6, 6), (None, 3), (None, None)], key=str)
    assert fingerprint_groups(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        linked_fingerprints(docs, 6)


def test_whole_documents(spark, sf_small):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_fingerprints(spark, sf_small).collect())) == directly(rows)
