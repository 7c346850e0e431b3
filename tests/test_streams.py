"""Streams give the batch result on one file, on a folder of parts, and in any file order."""

import os

import pytest
from pyspark.sql import functions as F

from cairn import session
from cairn.streaming import jobs


@pytest.fixture(params=["file", "folder", "shuffled"])
def table(request, spark, sf001):
    def path(name):
        source = os.path.join(sf001, f"{name}.parquet")
        if request.param == "file":
            return source
        out = f"{session.run_folder(spark, 'parts')}/{name}.parquet"
        rows = spark.read.parquet(source)
        rows = rows.repartition(4) if request.param == "shuffled" else rows.coalesce(1)
        rows.write.parquet(out)
        return out
    return path


def test_daily_counts_cover_every_plot(spark, table):
    path = table("cover_plots")
    counts = jobs.run_daily_counts_stream(spark, path, session.run_folder(spark, "daily"))
    assert counts.agg(F.sum("plots")).first()[0] == spark.read.parquet(path).select("plot_id").distinct().count()


def test_many_small_files_are_one_batch_with_little_state(spark, sf001):
    out, folder = session.run_folder(spark, "few"), f"{session.run_folder(spark, 'parts')}/timing_runs.parquet"
    spark.read.parquet(os.path.join(sf001, "timing_runs.parquet")).repartition(6).write.parquet(folder)
    asked = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1000")
        jobs.run_timing_stream(spark, folder, out)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1000"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", asked)
    assert [f for f in os.listdir(f"{out}/checkpoint/commits") if f.isdigit()] == ["0"]
    parts = [f for f in os.listdir(f"{out}/checkpoint/state/0") if f.isdigit()]
    assert len(parts) == 2 * spark.sparkContext.defaultParallelism


def test_current_reports_equal_the_batch(spark, table):
    from cairn.operators import reports

    path = table("run_reports")
    found = jobs.run_report_stream(spark, path, session.run_folder(spark, "current"))
    batch = reports.current_reports(reports.flatten(reports.parse_reports(spark.read.parquet(path))))
    assert sorted(r["report_id"] for r in found.collect()) == sorted(r["report_id"] for r in batch.collect())


def test_days_are_utc_days(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(jobs.utc_date(F.timestamp_seconds(F.lit(1_704_067_200))).cast("string"))
        assert row.first()[0] == "2024-01-01"
        assert spark.range(1).select(jobs.utc_date(F.timestamp_seconds(F.lit(-1))).cast("string")).first()[0] == "1969-12-31"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
