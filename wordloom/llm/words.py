"""Vectorised word and word-window hashes over a batch of texts.

A word is a maximal run of bytes other than the ASCII white space bytes 0x20 and
0x09-0x0D, so words are the same whether they are sought in UTF-8 bytes or in code
points.  Hashes are polynomial sums modulo 2**64 built from prefix sums, which gives the
hash of any word or of any run of words in constant time and without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1_000_000

_rng = np.random.default_rng(20_240_501)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C13  # odd and 3 modulo 8, so powers differ in their low bits
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(max(n, 1), dtype=np.uint64)
    have = 1
    while have < n:
        step = np.uint64(pow(base, have, 2**64))
        take = min(have, n - have)
        out[have : have + take] = out[:take] * step
        have += take
    return out


class _Powers:
    """Powers of the base and of its inverse, grown to the longest batch seen."""

    up = _powers(_BASE, 1)
    down = _powers(_INVERSE, 1)

    @classmethod
    def reach(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = -(-n // 2**20) * 2**20
            cls.up, cls.down = _powers(_BASE, size), _powers(_INVERSE, size)
        return cls.up, cls.down


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of a batch of texts, in order.

    `starts` and `ends` are byte positions in `data`; `first[i]` to `first[i + 1]` are
    the words of text i; `hashes` has one value per word and `sums` one prefix sum per byte.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def bytes_hash(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges [begin, end), white space included."""
        _, down = _Powers.reach(len(self.sums))
        return mixed((self.sums[end] - self.sums[begin]) * down[begin])

    def prefix(self) -> np.ndarray:
        """Prefix sums from which `runs` takes the hash of any run of words."""
        up, _ = _Powers.reach(len(self.hashes) + 1)
        sums = np.zeros(len(self.hashes) + 1, dtype=np.uint64)
        np.cumsum(self.hashes * up[: len(self.hashes)], out=sums[1:])
        return sums

    @staticmethod
    def runs(prefix: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the word runs [begin, end)."""
        _, down = _Powers.reach(len(prefix))
        return mixed((prefix[end] - prefix[begin]) * down[begin])

    def window_starts(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all windows of n words inside one text, and the text of each."""
        per_text = np.maximum(self.counts() - n + 1, 0)
        text = np.repeat(np.arange(len(per_text)), per_text)
        before = np.cumsum(per_text) - per_text
        return np.arange(len(text)) - before[text] + self.first[:-1][text], text


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of a string column; `lower` folds A-Z to a-z in the hashes."""
    data, offsets = text_buffers(column)
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    finishes = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]  # a text ends a word even where no space follows
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    up, down = _Powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[data]
    codes *= up[: len(data)]
    np.cumsum(codes, out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes, sums)


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """One string per text: its kept words joined by single spaces."""
    kept = np.flatnonzero(keep)
    before = np.concatenate([[0], np.cumsum(keep)])[words.first]
    lengths = words.ends[kept] - words.starts[kept] + 1
    last = before[1:][np.diff(before) > 0] - 1
    lengths[last] -= 1  # no space after the last word of a text
    at = np.concatenate([[0], np.cumsum(lengths)])
    source = np.repeat(words.starts[kept] - at[:-1], lengths) + np.arange(at[-1])
    out = words.data[np.minimum(source, max(len(words.data) - 1, 0))] if at[-1] else words.data[:0]
    spaces = at[1:] - 1
    out[np.delete(spaces, last)] = 32
    offsets = at[before].astype(np.int64)
    text = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(out))
    return text.cast(pa.string())


def pieces(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a piece take about `size` bytes; no text is cut."""
    index = batch.schema.get_field_index(column)
    _, offsets = text_buffers(batch.column(index))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end
