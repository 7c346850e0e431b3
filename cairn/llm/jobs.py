"""The corpus operators applied to the tables of a folder.

Every job takes ``(spark, data_dir)``, reads the whole table it is about and
returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn import session
from cairn.llm import (byte_bpe, decontamination, html_text, language_id, lexical_search, license_scan, near_dedup,
                       packing, quality_rules, token_counts, token_files)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in as few sequences of 1024 tokens as the packing finds."""
    return packing.pack(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), keep_ids=False)


def write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back."""
    folder = session.run_folder(spark, "token-files")
    token_files.write(_table(spark, data_dir, "documents"), folder, _tokenizer("byte_bpe_50k.json"))
    return token_files.digest(spark, folder)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is worth keeping."""
    return quality_rules.judge(_table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and of the passages in it, learned from the labelled ones outside the held-out quarter."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every stored web page."""
    return html_text.extract(_table(spark, data_dir, "pages"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of copies and near copies that every document belongs to."""
    return near_dedup.find_duplicates(_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states."""
    return license_scan.scan(_table(spark, data_dir, "documents"))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the words of every benchmark item."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the bytes that they decode to, as digests."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    coded = byte_bpe.decode(byte_bpe.encode(_table(spark, data_dir, "documents"), ranks), ranks)
    written = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"),
                        F.sha2("data", 256).alias("decoded_sha256"))
