"""WARC archives: exact round trips, framing and digest errors."""

from __future__ import annotations

import gzip
import hashlib
import io
import random

import pytest

from wordloom.llm.warc import archived_pages, read_archives, read_records, record, write_archives


def member(payload, page=1, original=None):
    return record(page, "http://a/", payload, hashlib.sha256(payload).hexdigest(), original)


def test_records_round_trip():
    rng = random.Random(1)
    payloads = [b"", b"x", b"\r\n\r\n", b"\r\n\r\nWARC/1.1\r\n" * 5, rng.randbytes(1_500_000), "é".encode() * 300_000]
    got = []
    archive = io.BytesIO(b"".join(map(member, payloads)))
    for found in read_records(archive, got.append):
        payload = payloads.pop(0)
        assert b"".join(got) == payload and found.payload_bytes == len(payload)
        got.clear()
    assert not payloads


def test_damage_is_noticed():
    """The archives here are damaged on purpose."""
    good = member(b"hello")
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(io.BytesIO(good[:-9])))
    for old, new in ((b"hello", b"jello"), (b"hello\r\n\r\n", b"hello"), (b"hello", b"hello you")):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(gzip.compress(gzip.decompress(good).replace(old, new)))))


def expected(rows):
    first = {}
    for page, html in rows:
        body = (html or "").encode()
        if len(body) >= 100 and page is not None:
            first[body] = min(page, first.get(body, page))
    out = []
    for page, html in rows:
        body = (html or "").encode()
        refers = first.get(body, page) if page is not None else None
        again = refers != page
        out.append((page, len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", refers if again else None))
    return sorted(out, key=str)


def test_odd_pages(spark, scratch):
    rows = [(5, "a" * 100), (3, "a" * 100), (3, "a" * 100), (None, "a" * 100), (9, None), (8, ""), (7, "é" * 50), (6, "é" * 50), (4, "b"), (2, "b")]
    pages = spark.createDataFrame([(p, f"u\n{p}", h, 1) for p, h in rows], "page_id long, url string, html string, digest int")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    got = read_archives(write_archives(pages, scratch), scratch).select(columns).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)
    assert read_archives(write_archives(pages.limit(0), scratch), scratch).count() == 0


def test_whole_pages(spark, sf_small):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_small}/pages.parquet").select("page_id", "html").collect()]
    assert sorted((tuple(r)[:5] for r in archived_pages(spark, sf_small).collect()), key=str) == expected(rows)
