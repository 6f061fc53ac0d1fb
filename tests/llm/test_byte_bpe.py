"""Byte-level BPE against an independent encoder, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from wordloom.llm.byte_bpe import SPLIT_PATTERN, ByteBPE, PerfectHash, decode_ids, decoded, encode_texts, read_ranks, token_digests


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def other(ranks):
    tokens = {t: i for i, t in enumerate(read_ranks(ranks))}
    return tiktoken.Encoding("other", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})


def odd_texts():
    rng = random.Random(2)
    signs = "aab tthhee  \n\t'sé ßñ漢字🙂́ <|endoftext|>0123.,!?ZQ"
    texts = ["", " ", "a" * 3000, "ab" * 900, "I'll  go\n\n now ", "<|endoftext|>", " \x00\x85x", "🙂" * 50]
    return texts + ["".join(rng.choice(signs) for _ in range(rng.randrange(200))) for _ in range(400)]


def test_perfect_hash_is_minimal():
    keys = [str(i).encode() for i in range(5000)]
    table = PerfectHash(keys)
    assert [table.get(k) for k in keys] == list(range(5000)) and None not in table.keys
    assert table.get(b"none") == -1 and PerfectHash([]).get(b"") == -1


def test_same_ids_as_other_encoder(ranks, other):
    coder = ByteBPE(read_ranks(ranks))
    for text in odd_texts():
        ids = coder.encode(text).tolist()
        assert ids == other.encode_ordinary(text)
        assert decoded(coder.tokens, ids) == text.encode()


def test_memory_of_pre_tokens_is_bounded(ranks, other, monkeypatch):
    monkeypatch.setattr("wordloom.llm.byte_bpe.REMEMBERED", 50)
    coder = ByteBPE(read_ranks(ranks))
    for text in odd_texts() * 2:
        assert coder.encode(text).tolist() == other.encode_ordinary(text)
        assert len(coder.known) <= 50 and len(coder.earlier) <= 50


def test_round_trip_in_spark(spark, ranks):
    rows = [(i, t, "x", "y") for i, t in enumerate([None, *odd_texts()])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded string")
    coded = decode_ids(encode_texts(docs, ranks), ranks)
    assert coded.columns == ["doc_id", "text", "ids", "decoded"]
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in coded.collect())
    assert decode_ids(encode_texts(docs.limit(0), ranks), ranks).count() == 0


def test_whole_documents(spark, sf_small, other):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    digest = lambda b: hashlib.sha256(b).hexdigest()
    for row in token_digests(spark, sf_small).collect():
        ids = other.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == digest(" ".join(map(str, ids)).encode())
        assert row.decoded_sha256 == digest(texts[row.doc_id].encode())
