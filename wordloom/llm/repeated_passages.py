"""Remove passages that occur more than once in a corpus, by seed and extend.

Every text is fingerprinted by winnowing: of the short seeds inside each window of
`min_words` words the one with the least hash is its anchor, so equal windows carry equal
anchors wherever they stand.  Texts meet on anchors that occur at least twice.  Around
such an anchor the match is extended both ways to the stretch of all windows it anchors;
stretches that agree in full are repeats as a whole, and where they differ their windows
are compared one by one.  The union of the repeated windows is the set of maximal repeats
of at least `min_words` words.

No group of occurrences is ever gathered or paired up: equal anchors, stretches and
windows are only counted (with partial counts before each shuffle), and the counts are
joined back, so a passage that a third of all documents share costs what any other does.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.batches import map_texts
from wordloom.llm.words import Words, joined, split_words
from wordloom.session import materialize

SEED_WORDS = 10
POSITION = np.uint64(0xFFFFFFFF)


def _anchored_runs(words: Words, min_words: int, seed_words: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: text, first window, number of windows, seed, stretch."""
    starts, text = words.window_starts(min_words)
    if not len(starts):
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, empty, empty, empty
    prefix = words.prefix()
    n = len(words.hashes)
    at = np.arange(n - seed_words + 1)
    seeds = words.runs(prefix, at, at + seed_words)
    # The upper half orders seeds, the lower half makes the rightmost of equals the least.
    least = (seeds & ~POSITION) | (POSITION - at.astype(np.uint64))
    width, span = 1, min_words - seed_words + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (POSITION - (least[starts] & POSITION)).astype(np.int64)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    stretch = words.runs(prefix, begin, begin + length - 1 + min_words)
    return text[first], begin - words.first[text[first]], length, seeds[anchor[first]].view(np.int64), stretch.view(np.int64)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, seed_words: int = SEED_WORDS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Drop every word covered by a window of `min_words` words found more than once.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed` and `kept_text`, the
    remaining words joined by single spaces.  A window counts as repeated if its words
    start anywhere else too, the same text included.  Rows that repeat another row's text
    lose all of it if it has `min_words` words.  A null text gives no words and an empty
    `kept_text`; null and repeated ids keep their rows apart by text.  Other columns are
    not read.
    """
    if min_words - seed_words + 1 > 32 or seed_words > min_words:
        raise ValueError("seed_words must be at most min_words and at least min_words - 31")
    id_type = docs.schema[doc_id].dataType.simpleString()
    # Rows with one id but different texts must not share removals.
    keyed = docs.select(
        F.col(doc_id).alias("doc"), F.hash(F.col(doc_id).isNull(), F.col(text)).alias("part"), F.col(text).alias("text")
    )

    def runs(piece: pa.RecordBatch) -> pa.RecordBatch:
        row, begin, length, seed, stretch = _anchored_runs(split_words(piece.column(2)), min_words, seed_words)
        rows = pa.array(row)
        return pa.RecordBatch.from_arrays(
            [pa.array(seed), pa.array(stretch), piece.column(0).take(rows), piece.column(1).take(rows), pa.array(begin * 32 + length - 1)],
            names=["seed", "stretch", "doc", "part", "span"],
        )

    anchored = map_texts(keyed, runs, f"seed long, stretch long, doc {id_type}, part int, span long")
    # Counts are stored before they are joined back: Spark then splits the rows of a hot
    # anchor, stretch or window over many tasks.
    seeds = (
        anchored.groupBy("seed")
        .agg(F.count("*").alias("n"), F.min("stretch").alias("low"), F.max("stretch").alias("high"))
        .where("n > 1")
        .select("seed", (F.col("low") == F.col("high")).alias("whole"))
    )
    shared = materialize(anchored.join(materialize(seeds, "repeated-seeds"), "seed"), "shared-anchors")
    differing = shared.where("not whole")
    classes = differing.groupBy("seed", "stretch").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "part", "span")).alias("at")
    )
    wanted = classes.groupBy(F.col("at.doc").alias("doc"), F.col("at.part").alias("part")).agg(
        F.collect_list(F.struct("seed", "stretch", "n", F.col("at.span").alias("span"))).alias("wanted")
    )

    def windows(piece: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(piece.column(0))
        lists = piece.column(1)
        asked = lists.flatten()
        span = asked.field("span").to_numpy()
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        count = span % 32 + 1
        which = np.repeat(np.arange(len(span)), count)
        offset = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        begin = (words.first[row] + span // 32)[which] + offset
        found = words.runs(words.prefix(), begin, begin + min_words).view(np.int64)
        take = pa.array(which)
        return pa.RecordBatch.from_arrays(
            [pa.array(found), *(asked.field(c).take(take) for c in ("seed", "stretch", "n")), pa.array(1 << offset)],
            names=["window", "seed", "stretch", "n", "bit"],
        )

    same_text = [F.col("d.doc").eqNullSafe(F.col("w.doc")), F.col("d.part") == F.col("w.part")]
    compared = map_texts(
        keyed.alias("d").join(wanted.alias("w"), same_text).select("d.text", "w.wanted"),
        windows,
        "window long, seed long, stretch long, n long, bit long",
    )
    compared = materialize(compared, "compared-windows")
    repeated = compared.groupBy("window").agg(F.sum("n").alias("total")).where("total > 1").select("window")
    masks = compared.join(materialize(repeated, "repeated-windows"), "window").groupBy("seed", "stretch").agg(F.bit_or("bit").alias("mask"))
    masks = materialize(masks, "repeated-stretches")
    spans = shared.where("whole").select("doc", "part", "span", F.lit(-1).cast("long").alias("mask"))
    spans = spans.unionByName(differing.join(masks, ["seed", "stretch"]).select("doc", "part", "span", "mask"))
    covers = spans.groupBy("doc", "part").agg(F.collect_list(F.struct("span", "mask")).alias("covers"))

    def remaining(piece: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(piece.column(1))
        lists = piece.column(2)
        covers = lists.flatten()
        span, mask = covers.field("span").to_numpy(), covers.field("mask").to_numpy()
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
        count = span % 32 + 1
        which = np.repeat(np.arange(len(span)), count)
        offset = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        begin = ((words.first[row] + span // 32)[which] + offset)[(mask[which] >> offset) & 1 == 1]
        steps = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        np.add.at(steps, begin, 1)
        np.add.at(steps, begin + min_words, -1)
        keep = np.cumsum(steps[:-1]) == 0
        kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[words.first])
        return pa.RecordBatch.from_arrays(
            [piece.column(0), pa.array(words.counts()), pa.array(words.counts() - kept), joined(words, keep)],
            names=[doc_id, "n_words", "n_removed", "kept_text"],
        )

    same_text = [F.col("d.doc").eqNullSafe(F.col("c.doc")), F.col("d.part") == F.col("c.part")]
    return map_texts(
        keyed.alias("d").join(covers.alias("c"), same_text, "left").select("d.doc", "d.text", "c.covers"),
        remaining,
        f"`{doc_id}` {id_type}, n_words long, n_removed long, kept_text string",
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 35 words found elsewhere are removed."""
    kept = remove_repeated_passages(spark.read.parquet(os.path.join(folder, "documents.parquet")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "kept_text")
