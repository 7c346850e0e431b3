"""The stored tables the service keeps, read as Parquet from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def cover_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cover_plots")


def dataset_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dataset_uploads")


def run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_requests")


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_reports")


def timing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timing_runs")


def soil_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "soil_types")
