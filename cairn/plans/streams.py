"""Streaming jobs as functions of (spark, data_dir): each runs to the end of its input.

``state_dir`` names the folder of an earlier call, whose progress the job then continues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.session import run_folder
from cairn.streaming import jobs


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def timing_stream_scaling(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    out = state_dir or run_folder(spark, "timing_stream_scaling")
    return jobs.run_timing_stream(spark, _path(data_dir, "timing_runs"), out)


def report_stream_current(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    out = state_dir or run_folder(spark, "report_stream_current")
    return jobs.run_report_stream(spark, _path(data_dir, "run_reports"), out)


def plot_stream_daily_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    out = state_dir or run_folder(spark, "plot_stream_daily_counts")
    return jobs.run_daily_counts_stream(spark, _path(data_dir, "cover_plots"), out)


def upload_stream_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    out = state_dir or run_folder(spark, "upload_stream_ingest")
    return jobs.run_upload_stream(spark, _path(data_dir, "dataset_uploads"), out)
