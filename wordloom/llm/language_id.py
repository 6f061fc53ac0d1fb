"""Language identification with error-correcting output codes.

Each language has a codeword; for every bit of the codewords a binary classifier over
hashed byte n-grams predicts which half of the languages a text belongs to.  Decoding
adds up the logistic loss of every codeword against all predictions, each bit weighted by
how well its classifier separates the training texts, and takes the nearest codeword, so
a few wrong bits do not change the answer.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.batches import add_columns, map_texts
from wordloom.llm.words import text_buffers

ORDERS = (1, 2, 3, 4)
BUCKETS = 2**14
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 32  # no letter: one common mark


def codewords(n: int) -> np.ndarray:
    """Codewords of +1 and -1 for n languages, one row each.

    Up to seven languages get the exhaustive code, in which any two codewords differ in
    half of the bits; more get the most widely spaced of many random codes.
    """
    if n <= 1:
        return np.ones((n, 1), dtype=np.int8)
    if n <= 7:
        return np.array([(1, *bits) for bits in product((1, -1), repeat=n - 1)][1:], dtype=np.int8).T
    rng, best, widest = np.random.default_rng(1), None, -1
    length = 10 * int(np.ceil(np.log2(n)))
    for _ in range(200):
        code = rng.choice(np.array([-1, 1], dtype=np.int8), (n, length))
        apart = (length - code.astype(int) @ code.T) // 2
        if (spaced := apart[~np.eye(n, dtype=bool)].min()) > widest and (abs(code.sum(0)) < n).all():
            best, widest = code, spaced
    return best


def _grams(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Offsets of the texts and, for each order, the bucket of the n-gram that ends at each byte."""
    data, offsets = text_buffers(column)
    folded = _FOLD[data]
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    code, out = np.zeros(len(data), dtype=np.uint32), []
    for k, order in enumerate(ORDERS):
        shifted = np.zeros_like(folded)
        shifted[k:] = folded[: len(folded) - k]
        shifted[place < k] = 32  # texts start after a mark
        code = (code ^ shifted * np.uint32(2654435761)) * np.uint32(0x85EBCA6B) + np.uint32(order)
        out.append((code >> np.uint32(18)).astype(np.int64) + k * BUCKETS)
    return offsets, out


@dataclass
class LanguageModel:
    """Classifier weights by n-gram bucket and bit, the codewords, and the weight of each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, column: pa.Array) -> np.ndarray:
        """What each binary classifier says about each text: the mean weight of its n-grams."""
        offsets, grams = _grams(column)
        out = np.zeros((len(offsets) - 1, self.weights.shape[1]))
        full = np.flatnonzero(np.diff(offsets))
        if len(full):
            for ids in grams:
                out[full] += np.add.reduceat(self.weights[ids], offsets[full], axis=0)
            out[full] /= np.diff(offsets)[full, None]
        return out

    def decode(self, margins: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest codeword, its probability, and whether another is almost as near."""
        evidence = margins * np.minimum(length, 64)[:, None] ** 0.5
        loss = np.stack([(np.logaddexp(0, -word * evidence) * self.trust).sum(1) for word in self.code], axis=1)
        near = np.exp(loss.min(1, keepdims=True) - loss)
        share = near / near.sum(1, keepdims=True)
        ranked = np.sort(share, axis=1)
        close = ranked[:, -2] > 0.5 * ranked[:, -1] if share.shape[1] > 1 else np.zeros(len(share), dtype=bool)
        return loss.argmin(1), ranked[:, -1], close


def train(labelled: DataFrame, sample: int = 5_000, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn the classifiers from about `sample` different texts of each language, chosen by a hash of the text.

    A language with fewer texts is learned from all of them, however common the others are,
    and copies count once.  n-grams are counted by Spark per language and bucket; only
    these counts, of a fixed number for each language, reach the driver.  Rows without a
    text or language are ignored.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("key")
    )
    sizes = {r.lang: r.texts for r in rows.groupBy("lang").agg(F.approx_count_distinct("key").alias("texts")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], codewords(0), np.zeros((0, 1)), np.ones(1))
    # The count of texts may be a few per cent off; small languages are taken whole all the same.
    shares = {name: 1_000_000 if size <= sample else 1_000_000 * sample // size for name, size in sizes.items()}
    share = F.create_map(*(F.lit(part) for pair in shares.items() for part in pair))[F.col("lang")]
    rows = rows.where(F.pmod("key", F.lit(1_000_000)) < share).dropDuplicates(["lang", "key"]).select("text", "lang")

    def counted(piece: pa.RecordBatch) -> pa.RecordBatch:
        offsets, grams = _grams(piece.column(0))
        known = np.searchsorted(languages, piece.column(1).to_pylist()) if piece.num_rows else np.zeros(0, dtype=np.int64)
        row = np.repeat(known, np.diff(offsets))
        width = BUCKETS * len(ORDERS)
        counts = sum(np.bincount(row * width + ids, minlength=len(languages) * width) for ids in grams)
        at = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["at", "n"])

    table = map_texts(rows, counted, "at long, n long", size=8_000_000).groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(languages) * BUCKETS * len(ORDERS))
    counts[table["at"].to_numpy(dtype=np.int64)] = table["n"].to_numpy()
    counts = counts.reshape(len(languages), len(ORDERS), BUCKETS)
    chance = (counts + 0.5) / (counts + 0.5).sum(axis=2, keepdims=True)
    chance = chance.reshape(len(languages), -1)
    code = codewords(len(languages))
    weights = np.zeros((chance.shape[1], code.shape[1]), dtype=np.float32)
    trust = np.ones(code.shape[1])
    for bit, side in enumerate(code.T):
        if len(set(side)) == 2:
            one, other = chance[side > 0].mean(0), chance[side < 0].mean(0)
            weights[:, bit] = np.log(one) - np.log(other)
            # How far apart the two halves lie, in expected weight per n-gram.
            trust[bit] = ((one - other) * weights[:, bit]).sum()
    return LanguageModel(languages, code, weights, trust / max(trust.mean(), 1e-9))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1) and `ambiguous` to every row.

    A text that is null or has no letter is `und` with score 0.  Input columns named like
    the new ones are replaced; all others pass unchanged and none of them is looked at.
    """
    # The model has a fixed size for each language.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        model = shared.value
        if not model.languages:
            nothing = [UNKNOWN] * len(column), [0.0] * len(column), [False] * len(column)
            return dict(zip(("lang_pred", "score", "ambiguous"), map(pa.array, nothing)))
        length = np.diff(text_buffers(column)[1])
        best, score, close = model.decode(model.margins(column), length)
        return {"lang_pred": pa.array(model.languages).take(pa.array(best)), "score": pa.array(score), "ambiguous": pa.array(close)}

    found = add_columns(docs, compute, "lang_pred string, score double, ambiguous boolean", text)
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return found.withColumns(
        {
            "lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN),
            "score": F.when(lettered, F.col("score")).otherwise(0.0),
            "ambiguous": lettered & F.col("ambiguous"),
        }
    )


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )
