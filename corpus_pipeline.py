"""From raw documents to token ids, in stages that are written and read again.

Each stage takes the session, the documents the stage before it kept, and the folder of
tables (`labels`, `benchmark`), and returns a DataFrame.  All but the last return the
columns of the documents, so stages can be left out or run on their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.byte_bpe import decode_ids, encode_texts
from wordloom.llm.decontamination import contaminated_passages
from wordloom.llm.near_duplicates import near_duplicates
from wordloom.llm.personal_data import redact_personal_data
from wordloom.llm.quality_rules import count_texts, judge_quality, learned_rules
from wordloom.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the base limits or the rules learned from `labels` reject, toxic ones included.

    Null and empty texts go, as they have no words.  Repeated rows share their fate.
    """
    stems, rules = learned_rules(docs, _table(spark, folder, "labels"))
    # The counts must not take the place of columns that happen to have their names.
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    kept = judge_quality(count_texts(docs.select("text", others.alias("others")), stems), rules).where("kept")
    return kept.select([F.col(c if c == "text" else f"others.`{c}`").alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every group of near duplicates keep the document with the least id.

    Rows without an id and texts without words stay; repeated rows stay or go together.
    """
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold items of `benchmark`, as they stand or with other values."""
    leaks = contaminated_passages(docs, _table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by placeholders and bring `n_chars` up to date."""
    clean = redact_personal_data(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives back its text.

    The vocabulary is the 50k byte-level one in the folder TOKENIZER_DIR names.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = decode_ids(encode_texts(docs, ranks), ranks)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents in `sf_dir`; each stage's result is stored below the work folder."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
