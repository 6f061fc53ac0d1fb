"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

A text is cut into pre-tokens by the vocabulary's split pattern.  A pre-token is resolved
in two tiers: a minimal perfect hash finds the ones that are vocabulary entries as they
stand, and the rest are merged pair by pair, with a heap of candidate merges over a linked
list of their bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from xxhash import xxh3_64_intdigest

from wordloom.llm.words import pieces

# How the byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 100_000  # pre-tokens in each of two generations; about 15 MB each


def read_ranks(path: str) -> list[bytes]:
    """Tokens in rank order from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[i] for i in range(len(ranked))]


class PerfectHash:
    """A minimal perfect hash of byte strings: every key has a slot of its own, no slot is empty.

    Keys are dealt into small buckets.  Starting with the fullest, each bucket takes the
    first displacement that moves all its keys to free slots; buckets of one key name
    their slot outright.  `keys` in slot order settle whether a string is a key at all.
    """

    def __init__(self, keys: list[bytes]) -> None:
        size = self.size = max(len(keys), 1)
        self.shifts = [0] * (size // 3 + 1)
        self.keys: list[bytes | None] = [None] * size
        self.values = [-1] * size
        buckets: dict[int, list[tuple[int, int]]] = {}
        for i, key in enumerate(keys):
            code = xxh3_64_intdigest(key)
            buckets.setdefault(code % len(self.shifts), []).append((code >> 16, i))
        free = iter(range(size))
        for bucket, members in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(members) == 1:
                slots = [next(s for s in free if self.values[s] < 0)]
                self.shifts[bucket] = -1 - slots[0]
            else:
                shift = 0
                while True:
                    slots = [(code ^ shift * 0x9E3779B1) % size for code, _ in members]
                    if len(set(slots)) == len(slots) and all(self.values[s] < 0 for s in slots):
                        break
                    shift += 1
                self.shifts[bucket] = shift
            for slot, (_, i) in zip(slots, members):
                self.keys[slot], self.values[slot] = keys[i], i

    def get(self, key: bytes) -> int:
        """The position of `key` in the list the hash was built from, or -1."""
        code = xxh3_64_intdigest(key)
        shift = self.shifts[code % len(self.shifts)]
        slot = -1 - shift if shift < 0 else ((code >> 16) ^ shift * 0x9E3779B1) % self.size
        return self.values[slot] if self.keys[slot] == key else -1


class ByteBPE:
    """Encoder and decoder for one vocabulary; `tokens` are in rank order."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN, whole: PerfectHash | None = None) -> None:
        self.tokens = tokens
        self.whole = whole or PerfectHash(tokens)
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        # Ranks of all tokens of two bytes, by those bytes, as every merge starts from them.
        self.byte_pairs = [self.ranks.get(bytes((one, other)), -1) for one in range(256) for other in range(256)]
        self.pattern = regex.compile(pattern)
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Merge neighbours in the order of their joint rank, leftmost first among equals.

        A part is known by its first byte; `after` and `before` link it to its neighbours.
        A heap entry holds rank, first byte and end of a pair in one number.
        """
        rank_of, push, pop, n = self.ranks.get, heapq.heappush, heapq.heappop, len(piece)
        bits = (n + 1).bit_length()
        low = (1 << bits) - 1
        after, before = list(range(1, n + 2)), list(range(-1, n))
        heap = [
            (rank << bits | i) << bits | i + 2
            for i, (one, other) in enumerate(zip(piece, piece[1:]))
            if (rank := self.byte_pairs[one << 8 | other]) >= 0
        ]
        heapq.heapify(heap)
        while heap:
            entry = pop(heap)
            end, left = entry & low, entry >> bits & low
            right = after[left]
            # Parts only grow, so a pair that still ends at the same byte is the same pair.
            if right >= n or after[right] != end:
                continue
            after[left], after[right] = end, n + 1
            if end < n:
                before[end] = left
                stop = after[end]
                if (rank := rank_of(piece[left:stop])) is not None:
                    push(heap, (rank << bits | left) << bits | stop)
            left = before[left]
            if left >= 0 and (rank := rank_of(piece[left:end])) is not None:
                push(heap, (rank << bits | left) << bits | end)
        ids, at = [], 0
        while at < n:
            stop = after[at]
            ids.append(rank_of(piece[at:stop]))
            at = stop
        return ids

    def piece_ids(self, piece: str) -> bytes:
        """Ids of a pre-token as 32-bit numbers; recent short ones are remembered.

        When the younger generation is full it becomes the older one, whose entries come
        back as they are used; so frequent pre-tokens stay and memory is bounded.
        """
        ids = self.earlier.get(piece)
        if ids is None:
            raw = piece.encode()
            rank = self.whole.get(raw)
            ids = array("i", (rank,) if rank >= 0 else self.merge(raw)).tobytes()
        if len(piece) < 64:
            if len(self.known) >= REMEMBERED:
                self.known, self.earlier = {}, self.known
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text."""
        parts = []
        for piece in self.pattern.findall(text):
            parts.append(self.known.get(piece) or self.piece_ids(piece))
        return np.frombuffer(b"".join(parts), dtype=np.int32)


def decoded(tokens: list[bytes], ids: Iterable[int]) -> bytes:
    """The bytes that ids stand for; `tokens` are in rank order."""
    return b"".join(map(tokens.__getitem__, ids))


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add `ids`, the token ids of each text; a null text has none.

    `ranks` is the path of the vocabulary file on the driver.  Special tokens have no
    meaning in a text: their strings are encoded like any other.  An input column named
    `ids` is replaced; all others pass unchanged.
    """
    # A vocabulary is fixed and small (about a megabyte), whatever the corpus.
    tokens = read_ranks(ranks)
    shared = docs.sparkSession.sparkContext.broadcast((tokens, PerfectHash(tokens)))
    kept = [c for c in docs.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The coder lives as long as its task, so reused workers keep none of its memory.
        vocabulary, whole = shared.value
        encode = ByteBPE(vocabulary, pattern, whole).encode
        for batch in batches:
            for piece in pieces(batch, text):
                ids = [encode(t.as_py() or "") for t in piece.column(piece.schema.get_field_index(text))]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([piece.column(piece.schema.get_field_index(c)) for c in kept] + [lists], names=[*kept, "ids"])

    return docs.mapInArrow(run, docs.select(*kept).schema.add("ids", ArrayType(IntegerType())))


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add `decoded`, the bytes that `ids` stand for; null ids give no bytes.

    An input column named `decoded` is replaced; all others pass unchanged.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks))
    kept = [c for c in encoded.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared.value
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                made = [decoded(tokens, x.values.to_numpy().tolist() if x.is_valid else ()) for x in ids.slice(begin, 256)]
                yield pa.RecordBatch.from_arrays([part.column(part.schema.get_field_index(c)) for c in kept] + [pa.array(made, pa.binary())], names=[*kept, "decoded"])

    return encoded.mapInArrow(run, encoded.select(*kept).schema.add("decoded", "binary"))


def token_digests(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both.

    `ranks` defaults to the 50k byte-level vocabulary in the folder TOKENIZER_DIR names.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, ranks).select("doc_id", "ids"), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
