"""Near-duplicate documents by a multi-index Hamming join over min-hash signatures.

A signature has `values` min-hashes of 16 bits, cut into `chunks` equal chunks.  If two
signatures differ in at most `distance` values, some chunk differs in at most
`distance // chunks` of them; enumerating which values of a chunk may be wrong and keying
on the others therefore brings every such pair together under at least one key.  With the
default settings two documents of similarity 0.75 miss each other with a chance of about
two in a hundred thousand.

Documents with equal shingle sets are one class from the start.  Under a key, classes are
first compared with a few of their most central members only, and what is linked that way
is joined into components; this settles most groups in work linear in their size.  Where
a key still joins several components, all pairs between them are compared, in blocks of
bounded size.  Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.batches import map_texts
from wordloom.llm.components import connected_components
from wordloom.llm.words import Words, mixed, split_words
from wordloom.session import materialize

SHINGLE_WORDS = 5
BLOCK_TEXTS, BLOCK_SHINGLES = 1_500, 1_000_000  # what one side of a comparison holds at most, on average
_FACTORS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's begin and end.

    A text with fewer than `size` words has its whole word sequence as its one shingle.
    """
    prefix, counts = words.prefix(), words.counts()
    starts, text = words.window_starts(size)
    short = np.flatnonzero((counts > 0) & (counts < size))
    begin = np.concatenate([starts, words.first[short]])
    end = np.concatenate([starts + size, words.first[short + 1]])
    text = np.concatenate([text, short])
    order = np.argsort(text, kind="stable")
    hashes = words.runs(prefix, begin[order], end[order])
    per_text = np.bincount(text, minlength=len(counts))
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][per_text > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _signatures(hashes: np.ndarray, bounds: np.ndarray, values: int) -> np.ndarray:
    """The low 16 bits of `values` min-hashes for every text; zeros for an empty one."""
    out = np.zeros((len(bounds) - 1, values), dtype=np.uint16)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        for k in range(values):
            least = np.minimum.reduceat(hashes * _FACTORS[k], bounds[full])
            out[full, k] = mixed(least).astype(np.uint16)
    return out


def _class_sums(hashes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit sums that identify each shingle set whatever its order."""
    out = []
    for salt in (0x51ED270B, 0x2545F491):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes ^ np.uint64(salt)))])
        out.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
    return out


def _keys(signatures: np.ndarray, chunks: int, distance: int) -> np.ndarray:
    """One key for every chunk and every choice of its values that may be wrong."""
    size, errors = signatures.shape[1] // chunks, distance // chunks
    out = []
    for chunk in range(chunks):
        for right in combinations(range(chunk * size, (chunk + 1) * size), size - errors):
            key = np.full(len(signatures), len(out) + 1, dtype=np.uint64)
            for k in right:
                key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + signatures[:, k])
            out.append(key)
    return np.stack(out, axis=1).view(np.int64)


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: float, size: int) -> DataFrame:
    """The pairs (`u`, `v`) whose shingle sets reach the similarity."""
    left = texts.select(F.col("node").alias("u"), F.col("text").alias("text_u"))
    right = texts.select(F.col("node").alias("v"), F.col("text").alias("text_v"))

    def linked(piece: pa.RecordBatch) -> pa.RecordBatch:
        a, first_a = shingle_sets(split_words(piece.column(2), lower=True), size)
        b, first_b = shingle_sets(split_words(piece.column(3), lower=True), size)
        good = np.zeros(piece.num_rows, dtype=bool)
        for i in range(piece.num_rows):
            one, other = a[first_a[i] : first_a[i + 1]], b[first_b[i] : first_b[i + 1]]
            if min(len(one), len(other)) >= similarity * max(len(one), len(other)):
                both = np.sort(np.concatenate([one, other]))
                common = int((both[1:] == both[:-1]).sum())
                good[i] = common >= similarity * (len(both) - common)
        return piece.select(["u", "v"]).filter(pa.array(good))

    joined = pairs.join(left, "u").join(right, "v").select("u", "v", "text_u", "text_v")
    return map_texts(joined, linked, joined.select("u", "v").schema, "text_u")


def _links_between(keys: np.ndarray, key: int, hashes: np.ndarray, bounds: np.ndarray, label: np.ndarray, second: int) -> Iterator[tuple[int, int, int]]:
    """Pairs of texts in different components, with the number of shingles they share.

    The first side ends at `second`, where the other begins; at 0 all texts are paired with
    each other.  Pairs that share an earlier key are left to that one.  The caller may
    change `label` as it links components.
    """
    _, ids = np.unique(hashes, return_inverse=True)
    marked = np.zeros(len(hashes), dtype=bool)
    for u in range(second or len(label)):
        start = second or u + 1
        others = start + np.flatnonzero(label[start:] != label[u])
        equal = keys[others] == keys[u]
        others = others[equal.any(axis=1) & (keys[u, equal.argmax(axis=1)] == key)]
        if len(others):
            own = ids[bounds[u] : bounds[u + 1]]
            marked[own] = True
            common = np.add.reduceat(marked[ids[bounds[start] :]], bounds[start:-1] - bounds[start], dtype=np.int64)
            marked[own] = False
            for v in others.tolist():
                if label[v] != label[u]:
                    yield u, v, int(common[v - start])


def _links_across(groups: DataFrame, shingles: DataFrame, id_type: str, similarity: float, keys_of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Links (`u`, `v`) between components that meet under a key.

    `groups` has `key`, `node` and `root`, `shingles` the sorted set of every node and its
    size `n`.  A group is cut into blocks, and each two blocks are compared in a task of
    their own; of the links found there, those that join components are returned.
    """
    sizes = groups.join(shingles.select("node", "n"), "node").groupBy("key")
    blocks = sizes.agg(F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    sides = (
        groups.join(blocks, "key")
        .withColumn("block", block)
        .withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("key", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"), "block", "node", "root")
        .join(shingles.select("node", "shingles"), "node")
    )

    def linked(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        key, one, other = (part.as_py() for part in group)
        table = table.sort_by("block")
        sets = table["shingles"].to_pylist()
        bounds = np.concatenate([[0], np.cumsum([len(s) // 8 for s in sets])])
        hashes, n = np.frombuffer(b"".join(sets), dtype=np.uint64), np.diff(bounds)
        label = table["root"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
        second = int((table["block"].to_numpy() == one).sum()) if one != other else 0
        found = []
        if one == other or 0 < second < len(sets):
            for u, v, common in _links_between(keys_of(hashes, bounds), key, hashes, bounds, label, second):
                if common >= similarity * (n[u] + n[v] - common):
                    found.append((u, v))
                    label[label == label[v]] = label[u]
        u, v = (pa.array([pair[side] for pair in found], pa.int64()) for side in (0, 1))
        return pa.table({"u": table["node"].take(u), "v": table["node"].take(v)})

    return sides.groupBy("key", "one", "other").applyInArrow(linked, f"u {id_type}, v {id_type}")


def near_duplicates(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = SHINGLE_WORDS,
    values: int = 32,
    chunks: int = 8,
    distance: int = 15,
    pivots: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of `similarity` or more.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the least id
    that links lead to, itself included) and `kept` (whether that is its own id).  Letters
    A-Z count as lower case.  A text without words, or null, has no shingles and no links.
    Rows that share an id share a component.  A row without an id is kept; it carries the
    component of documents with the same shingles, if any.  Other columns are not read.
    """
    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    id_type = docs.schema[doc_id].dataType.simpleString()

    def described(piece: pa.RecordBatch) -> pa.RecordBatch:
        hashes, bounds = shingle_sets(split_words(piece.column(1), lower=True), shingle_words)
        signatures = _signatures(hashes, bounds, values)
        low, high = _class_sums(hashes, bounds)
        return pa.RecordBatch.from_arrays(
            [piece.column(0), pa.array(np.diff(bounds)), pa.array(low), pa.array(high), pa.array([s.tobytes() for s in signatures], pa.binary())],
            names=["doc", "n", "low", "high", "signature"],
        )

    sets = materialize(map_texts(source, described, f"doc {id_type}, n long, low long, high long, signature binary"), "shingle-sets")
    same = ["n", "low", "high"]
    classes = sets.where("n > 0 and doc is not null").groupBy(*same).agg(F.min("doc").alias("node"), F.max("signature").alias("signature"))

    def keyed(batches):
        for batch in batches:
            raw = b"".join(batch.column(1).to_pylist())
            keys = _keys(np.frombuffer(raw, dtype=np.uint16).reshape(-1, values), chunks, distance)
            nodes = batch.column(0).take(pa.array(np.repeat(np.arange(len(keys)), keys.shape[1])))
            yield pa.RecordBatch.from_arrays([nodes, pa.array(keys.ravel())], names=["node", "key"])

    keys = classes.select("node", "signature").mapInArrow(keyed, f"node {id_type}, key long")
    groups = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(keys.join(groups, "key"), "signature-keys")
    central = members.groupBy("node").agg(F.sum("size").alias("weight"))
    chosen = materialize(
        members.join(central, "node")
        .groupBy("key", F.pmod(F.xxhash64("key", "node"), F.lit(pivots)).alias("part"))
        .agg(F.max(F.struct("weight", "node")).alias("top"))
        .select("key", F.col("top.node").alias("pivot"), F.col("top.weight").alias("weight")),
        "signature-pivots",
    )
    pairs = materialize(
        members.join(chosen, "key")
        .where("node != pivot")
        .groupBy(F.col("node").alias("u"), F.col("pivot").alias("v"))
        .agg(F.count("*").alias("shared"), F.max("weight").alias("weight")),
        "signature-pairs",
    )
    texts = materialize(source.join(central.select(F.col("node").alias("doc")), "doc").select(F.col("doc").alias("node"), "text"), "compared-texts")

    best = pairs.groupBy("u").agg(F.max_by("v", F.struct("shared", "weight", "v")).alias("v"))
    first = connected_components(_confirmed(best, texts, similarity, shingle_words))
    root = lambda c: first.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}"))
    apart = (
        pairs.join(root("u"), "u", "left")
        .join(root("v"), "v", "left")
        .where("coalesce(root_u, u) != coalesce(root_v, v)")
        .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .distinct()
    )
    more = _confirmed(apart, texts, similarity, shingle_words)
    links = first.select(F.col("node").alias("u"), F.col("root").alias("v")).unionByName(more)
    roots = connected_components(links)

    # Pivots have been compared with their whole group.
    others = members.join(chosen.select("key", F.col("pivot").alias("node")), ["key", "node"], "left_anti").select("key", "node")
    others = others.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    several = others.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most").select("key")
    unsettled = materialize(others.join(several, "key"), "unsettled-groups")

    def shingled(piece: pa.RecordBatch) -> pa.RecordBatch:
        hashes, bounds = shingle_sets(split_words(piece.column(1), lower=True), shingle_words)
        sets = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        return pa.RecordBatch.from_arrays([piece.column(0), pa.array(np.diff(bounds)), pa.array(sets, pa.binary())], names=["node", "n", "shingles"])

    unsettled_texts = texts.join(unsettled.select("node").distinct(), "node", "left_semi").distinct().select("node", "text")
    shingles = materialize(map_texts(unsettled_texts, shingled, f"node {id_type}, n long, shingles binary").where("n > 0"), "unsettled-shingles")
    keys_of = lambda hashes, bounds: _keys(_signatures(hashes, bounds, values), chunks, distance)
    across = _links_across(unsettled, shingles, id_type, similarity, keys_of)
    links = roots.select(F.col("node").alias("u"), F.col("root").alias("v")).unionByName(across)
    roots = connected_components(links).withColumnRenamed("root", "component_id")
    labelled = classes.select(*same, "node").join(roots, "node", "left").select(*same, F.coalesce("component_id", "node").alias("component_id"))
    found = sets.drop("signature").join(labelled, same, "left").select(
        F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id")
    )
    return found.withColumn("kept", F.coalesce(F.col(doc_id) == F.col("component_id"), F.lit(True)))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(os.path.join(folder, "documents.parquet")))
