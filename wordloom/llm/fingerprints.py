"""Near-duplicate documents by 64-bit fingerprints that differ in few bits.

A fingerprint is the majority vote, bit by bit, over the hashes of a text's word shingles
(SimHash), so similar texts differ in few bits.  Pairs are found by covering the space
with anchor points: the words of a Hamming code lie so densely among all bit strings that
each string is within one bit of one.  Of two fingerprints that differ in at most four
bits, one half differs in at most two; some string lies half-way, one bit from either,
and the anchor next to it is within the covering radius plus that bit of both.  Each
fingerprint is therefore copied to every anchor within two bits of its halves, and only
fingerprints that meet at an anchor are compared.

Equal fingerprints are one from the start, so a text with any number of copies is
compared once.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wordloom.llm.batches import map_texts
from wordloom.llm.components import connected_components
from wordloom.session import materialize

SHINGLE_WORDS = 4
SEED = 42
VOTES = 65_536  # hashes whose bits are counted at once
CODE_BITS = 31  # length of the Hamming code; the top bit of each half takes no part in it
BLOCK = 4_096  # fingerprints at one anchor that one task compares with the others there


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The majority bits of the hashes of all shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z are folded, only ASCII white space splits
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(word) + 1 for word in words])
    size = min(size, len(words))
    starts = np.concatenate([[0], ends[: len(words) - size]]).tolist()
    stops = (ends[size - 1 :] - 1).tolist()
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), VOTES):
        hashes = [xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[at : at + VOTES], stops[at : at + VOTES])]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<u8")[0])


def _offsets(spark: SparkSession) -> DataFrame:
    """For each syndrome the ways to an anchor: the bits to flip, at most two.

    Bits are numbered from 1; number 0 stands for no bit.  Flipping two bits changes the
    syndrome by the exclusive or of their numbers.
    """
    pairs = spark.range((CODE_BITS + 1) ** 2).selectExpr(f"int(id % {CODE_BITS + 1}) as i", f"int(id div {CODE_BITS + 1}) as j")
    return pairs.where("i < j or i + j = 0").selectExpr(
        "i ^ j as syndrome", "shiftright(shiftleft(1L, i), 1) | shiftright(shiftleft(1L, j), 1) as flips", "int(i > 0) + int(j > 0) as far"
    )


def _syndrome(bits: Column) -> Column:
    """The exclusive or of the numbers of all set bits; 0 for a word of the code."""
    out = F.lit(0)
    for k in range(CODE_BITS.bit_length()):
        numbered = sum(1 << number - 1 for number in range(1, CODE_BITS + 1) if number >> k & 1)
        out = out + F.shiftleft(F.bit_count(bits.bitwiseAND(F.lit(numbered))) % 2, k)
    return out


def at_anchors(prints: DataFrame) -> DataFrame:
    """Copy every fingerprint `print` to the anchors within two bits of its halves.

    Adds `anchor`, and `far`, the number of bits between them.
    """
    halves = F.array(*[F.struct(F.lit(h).alias("half"), F.shiftrightunsigned("print", 32 * h).bitwiseAND(F.lit(2**CODE_BITS - 1)).alias("bits")) for h in (0, 1)])
    placed = prints.select("print", F.inline(halves)).withColumn("syndrome", _syndrome(F.col("bits")))
    # The offsets are some 500 rows whatever the corpus.
    anchor = F.col("bits").bitwiseXOR(F.col("flips")) + F.col("half") * F.lit(2**CODE_BITS)
    return placed.join(F.broadcast(_offsets(prints.sparkSession)), "syndrome").select("print", anchor.alias("anchor"), "far")


def linked_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Connect distinct fingerprints (column `print`) that differ in at most `distance` bits.

    Returns `node` and `root`, the least fingerprint of its component as a signed number,
    for every fingerprint with a link.  At each anchor all are first compared with the one
    nearest to it, which settles a crowd of copies in work linear in its size.  Where that
    leaves several components, members of different ones are compared in blocks.
    """
    if not 0 <= distance <= 5:
        raise ValueError("two halves guarantee a distance of 5 bits at most")
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance
    copies = at_anchors(prints)
    crowds = copies.groupBy("anchor").agg(F.count("*").alias("size"), F.min(F.struct("far", "print")).alias("nearest")).where("size > 1")
    members = materialize(copies.join(crowds.select("anchor", "size", F.col("nearest.print").alias("centre")), "anchor").where("print != centre"), "fingerprint-anchors")
    first = members.where(near("print", "centre")).select(F.col("print").alias("u"), F.col("centre").alias("v")).distinct()
    roots = connected_components(first)

    rest = members.where("size > 2").join(roots.withColumnRenamed("node", "print"), "print", "left").select("anchor", "size", "print", F.coalesce("root", "print").alias("root"))
    several = rest.groupBy("anchor").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("anchor")
    rest = materialize(rest.join(several, "anchor").withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")), "unsettled-fingerprints")
    left = rest.withColumn("block", F.pmod(F.xxhash64("print"), "blocks")).alias("a")
    right = rest.withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1L)"))).alias("b")
    across = left.join(right, (F.col("a.anchor") == F.col("b.anchor")) & (F.col("a.block") == F.col("b.block")) & (F.col("a.root") < F.col("b.root")) & near("a.print", "b.print"))
    links = roots.select(F.col("node").alias("u"), F.col("root").alias("v"))
    return connected_components(links.unionByName(across.select(F.col("a.root").alias("u"), F.col("b.root").alias("v")).distinct()))


def fingerprint_groups(docs: DataFrame, distance: int = 4, shingle_words: int = SHINGLE_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most `distance` bits.

    Returns one row per input row: `doc_id`, `fingerprint` (16 hexadecimal digits) and
    `component_id`, the least id that links lead to, itself included.  Texts without words,
    null ones too, have the fingerprint zero and are linked like any others.  Repeated rows
    share a component.  A row without an id carries the component of its fingerprint, which
    is null if no linked row has an id.  Other columns are not read.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()

    def printed(piece: pa.RecordBatch) -> pa.RecordBatch:
        prints = np.array([fingerprint(t.as_py(), shingle_words) for t in piece.column(1)], dtype=np.uint64)
        return pa.RecordBatch.from_arrays([piece.column(0), pa.array(prints.view(np.int64))], names=["doc", "print"])

    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    prints = materialize(map_texts(source, printed, f"doc {id_type}, print long"), "fingerprints")
    distinct = materialize(prints.groupBy("print").agg(F.min("doc").alias("least")), "distinct-fingerprints")
    roots = linked_fingerprints(distinct.select("print"), distance).withColumnRenamed("node", "print")
    named = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    components = named.groupBy("root").agg(F.min("least").alias("component_id"))
    labelled = named.join(components, "root").select("print", "component_id")
    return prints.join(labelled, "print").select(
        F.col("doc").alias(doc_id), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group it belongs to."""
    return fingerprint_groups(spark.read.parquet(os.path.join(folder, "documents.parquet")))
