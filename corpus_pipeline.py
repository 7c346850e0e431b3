"""Turns a table of raw documents into packed training sequences.

``STAGES`` run in order; each works on what its predecessor kept, stored as
Parquet. Every stage takes ``(spark, docs, data_dir)``; all but the last return
rows of the documents table with its columns unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cairn import session
from cairn.llm import decontamination, language_id, near_dedup, packing, quality_rules


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep texts in a language that the labelled documents teach."""
    return language_id.keep_identified(docs, language_id.train(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return near_dedup.keep_one(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents in sequences of 1024 tokens, with their ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(docs, tokenizer, max_chunks=100_000)  # earlier stages left memory in the same workers


STAGES = [
    ("language", identify_language),
    ("quality", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = session.materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
