"""Dataset files read by path: comma- or tab-separated text and JSON.

These are the loaders a user points at a file or a folder of part files.
Each is one Spark scan, so a folder of many large files is read in parallel
splits; nothing passes through the driver. The reader follows the suffix of
the path: ``.csv`` comma-separated, ``.json`` one JSON document per file
(a top-level array gives one row per element), ``.jsonl`` JSON Lines,
``.txt`` and ``.tsv`` tab-separated, ``.parquet`` Parquet, and anything else
comma-separated. Suffixes are matched without regard to case. Delimited files
have a header line and get inferred column types unless a schema is given.

Type inference scans the data once more; on very large inputs pass a schema
(or ``samplingRatio``) to keep the scan to one pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUFFIX_FORMATS = {".csv": "csv", ".json": "json", ".jsonl": "jsonl", ".txt": "tsv",
                  ".tsv": "tsv", ".parquet": "parquet"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             **options) -> DataFrame:
    """Comma-separated text with a header line."""
    reader = spark.read.options(header=True, **options)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             **options) -> DataFrame:
    """Tab-separated text with a header line."""
    return read_csv(spark, path, schema, sep="\t", **options)


def read_json(spark: SparkSession, path: str, multiline: bool = True,
              schema: T.StructType | str | None = None, **options) -> DataFrame:
    """JSON files: whole documents by default, one record per line otherwise.

    In whole-document mode a file holding an array yields one row per element
    and a file holding one object yields one row. A JSON Lines file read this
    way yields only its first record, so read such files with
    ``multiline=False``.
    """
    reader = spark.read.options(multiLine=multiline, **options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def file_format(path: str) -> str:
    """The reader for ``path`` by its suffix; unknown suffixes are comma-separated."""
    _, ext = os.path.splitext(path.rstrip("/"))
    return SUFFIX_FORMATS.get(ext.lower(), "csv")


def load_table(spark: SparkSession, path: str, format: str | None = None,
               schema: T.StructType | str | None = None, **options) -> DataFrame:
    """Read a dataset file or folder, choosing the reader by suffix or ``format``."""
    fmt = format or file_format(path)
    if fmt == "csv":
        return read_csv(spark, path, schema, **options)
    if fmt == "tsv":
        return read_tsv(spark, path, schema, **options)
    if fmt == "json":
        return read_json(spark, path, True, schema, **options)
    if fmt == "jsonl":
        return read_json(spark, path, False, schema, **options)
    if fmt == "parquet":
        reader = spark.read.options(**options)
        return (reader.schema(schema) if schema is not None else reader).parquet(path)
    raise ValueError(f"unknown format {fmt!r}; use csv, tsv, json, jsonl or parquet")
