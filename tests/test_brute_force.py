"""Jobs without a reference statement, checked against plain Python over the same tables."""

from __future__ import annotations

import os
import re
from collections import Counter

import duckdb
import pytest

from wordloom.plans import corpus as C
from wordloom.plans import tables as T

KEPT = re.compile(r"(?:[a-z]{5,25}|[0-9]{2,12})")


def _java_split(text):
    if text is None:
        return []
    if text == "":
        return [""]
    stripped = text.rstrip(" ")
    return [] if stripped == "" else stripped.split(" ")


def _lines(folder):
    path = os.path.join(folder, "corpus_lines.parquet")
    sql = f"SELECT DISTINCT ON (line_id) line_id, shard, file_name, text FROM read_parquet('{path}') ORDER BY line_id"
    return duckdb.sql(sql).fetchall()


@pytest.mark.parametrize("split_bytes", [1 << 30, 4096])
def test_split_scope_pairs_against_python(spark, sf_mid, split_bytes):
    seqs: dict[tuple, list[str]] = {}
    offsets: dict[tuple, int] = {}
    for line_id, shard, file_name, text in _lines(sf_mid):
        key = (shard, file_name)
        start = offsets.get(key, 0)
        offsets[key] = start + len((text or "").encode("utf-8")) + 1
        split = max(start - 1, 0) // split_bytes  # a line at the very end of a split is still read with it
        kept = [t.lower() for t in _java_split(text)]
        seqs.setdefault((shard, file_name, split), []).extend(t for t in kept if KEPT.fullmatch(t))
    expected = Counter()
    for toks in seqs.values():
        expected.update(zip(toks, toks[1:]))
    got = Counter({(r[0], r[1]): r[2] for r in C.split_scope_pair_counts(spark, sf_mid, split_bytes=split_bytes).collect()})
    assert got == expected


def test_hypothesis_judgement_follows_the_p_value(spark, sf_mid):
    test = T.survivor_age_test(spark, sf_mid).first()
    row = T.survival_hypothesis_judgement(spark, sf_mid, alpha=0.05).first()
    assert row["p_value"] == pytest.approx(test["p_value"])
    assert row["decision"] == ("reject" if test["p_value"] < 0.05 else "accept")
    loose = T.survival_hypothesis_judgement(spark, sf_mid, alpha=1.0).first()
    assert loose["decision"] == "reject"
