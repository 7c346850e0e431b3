"""Jobs over uploaded files: ingest, per-format readers and per-file profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.columns import is_finite
from cairn.operators import timing
from cairn.plans import upload_runs
from cairn.sources import tables
from cairn.sources import uploads as up
from cairn.session import run_folder


def _uploads(spark, data_dir):
    return tables.dataset_uploads(spark, data_dir)


def ingest_uploads(uploads: DataFrame, out_dir: str) -> DataFrame:
    """Parse every upload; write ok rows keyed by upload_id, quarantine the rest.

    Rows go to ``rows`` clustered by upload_id (one shuffle on the key), the
    per-upload outcome to ``status`` and empty or corrupt uploads with their
    status to ``quarantine``. Returns the stored status table.
    """
    parsed = up.parse_uploads(uploads)
    parsed.status.write.mode("overwrite").parquet(f"{out_dir}/status")
    status = uploads.sparkSession.read.parquet(f"{out_dir}/status")
    ok = status.where(F.col("status") == "ok").select("upload_id")
    (parsed.rows.join(ok, "upload_id", "left_semi").repartition("upload_id")
     .sortWithinPartitions("upload_id", "row_no")
     .write.mode("overwrite").parquet(f"{out_dir}/rows"))
    (uploads.join(status.where(F.col("status") != "ok"), "upload_id")
     .select("upload_id", "filename", "uploaded_at", "status", "content")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    return status


def upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_uploads(_uploads(spark, data_dir), run_folder(spark, "upload_ingest"))


def _suffix_columns(spark, data_dir, suffix: str, fmt: str) -> DataFrame:
    files = _uploads(spark, data_dir).where(F.col("filename").endswith(suffix))
    return up.parse_uploads(files, F.lit(fmt)).columns


def read_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _suffix_columns(spark, data_dir, ".csv", "csv").select(
        "upload_id", "ordinal", "column_name", "data_type", "non_null")


def read_tsv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _suffix_columns(spark, data_dir, ".txt", "tsv").select(
        "upload_id", "ordinal", "column_name", "data_type", "non_null")


def read_json_documents(uploads: DataFrame, out_dir: str) -> DataFrame:
    """Field table of whole-file JSON uploads; corrupt documents are quarantined."""
    parsed = up.parse_uploads(uploads, F.lit("json"))
    (uploads.join(parsed.status.where(F.col("status") != "ok"), "upload_id")
     .select("upload_id", "filename", "status", "content")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    return parsed.columns.select("upload_id", "ordinal", F.col("column_name").alias("field"),
                                 "data_type", "non_null")


def read_json_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    files = _uploads(spark, data_dir).where(F.col("filename").endswith(".json"))
    return read_json_documents(files, run_folder(spark, "read_json_uploads"))


def read_json_lines(uploads: DataFrame, out_dir: str) -> DataFrame:
    """Field table of JSON Lines uploads; bad lines are set aside with line numbers."""
    good, bad = up.jsonl_records(uploads)
    bad.write.mode("overwrite").parquet(f"{out_dir}/bad_lines")
    cols = up.json_columns(good)
    return cols.select("upload_id", (F.col("pos") + 1).cast("int").alias("ordinal"),
                       F.col("column_name").alias("field"), "data_type",
                       F.col("non_null").cast("bigint").alias("non_null"))


def read_jsonl_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    files = _uploads(spark, data_dir).where(F.col("filename").endswith(".jsonl"))
    return read_json_lines(files, run_folder(spark, "read_jsonl_uploads"))


def _parsed(spark, data_dir):
    return up.parse_uploads(_uploads(spark, data_dir))


def upload_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir).columns.select(
        "upload_id", "format", "ordinal", "column_name", "data_type", "is_numeric")


def upload_null_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = _parsed(spark, data_dir).columns
    return cols.select("upload_id", "ordinal", "column_name", "null_count",
                       F.try_divide(F.col("null_count") * 100.0, F.col("n_rows")).alias("null_pct"))


def numeric_summaries(parsed: up.ParsedUploads) -> DataFrame:
    """min, max, mean, sample stddev of each numeric column of each upload."""
    nums = up.numeric_rows(parsed)
    vals = nums.select("upload_id", F.posexplode("nums").alias("k", "x"))
    stats = vals.groupBy("upload_id", "k").agg(
        F.min("x").alias("min"), F.max("x").alias("max"), F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("stddev"))
    numeric = parsed.columns.where("is_numeric").select(
        "upload_id", "ordinal", "column_name",
        (F.row_number().over(_by_upload()) - 1).alias("k"))
    return numeric.join(stats, ["upload_id", "k"], "left").select(
        "upload_id", "ordinal", "column_name", "min", "max", "mean", "stddev")


def _by_upload():
    from pyspark.sql import Window
    return Window.partitionBy("upload_id").orderBy("ordinal")


def upload_numeric_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return numeric_summaries(_parsed(spark, data_dir))


def profile_summary(parsed: up.ParsedUploads) -> DataFrame:
    nums = up.numeric_rows(parsed)
    clean = nums.groupBy("upload_id").agg(F.count_if("clean").alias("clean_rows"))
    numeric = parsed.columns.groupBy("upload_id").agg(
        F.count_if("is_numeric").cast("int").alias("numeric_columns"))
    return (parsed.status.where(F.col("status") == "ok")
            .join(numeric, "upload_id", "left").join(clean, "upload_id", "left")
            .select("upload_id", "n_rows", "n_columns",
                    F.coalesce("numeric_columns", F.lit(0)).cast("int").alias("numeric_columns"),
                    F.coalesce("clean_rows", F.lit(0)).cast("bigint").alias("clean_rows")))


def upload_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_summary(_parsed(spark, data_dir))


def target_correlations(parsed: up.ParsedUploads, max_features: int = 10) -> DataFrame:
    """Per upload with two numeric columns: target, strongest first-ten feature, r."""
    nums = up.numeric_rows(parsed).where("clean").where(F.size("nums") >= 2)
    y = F.element_at("nums", -1)
    p = F.size("nums") - 1
    aggs = [F.count(F.lit(1)).alias("n"), F.stddev_samp(y).alias("sy"),
            F.first("names").alias("names")]
    for i in range(max_features):
        x = F.when(F.lit(i) < p, F.get("nums", i))
        aggs += [F.covar_samp(x, y).alias(f"c{i}"), F.stddev_samp(x).alias(f"s{i}")]
    stats = nums.groupBy("upload_id").agg(*aggs)
    entries = []
    for i in range(max_features):
        r = F.try_divide(F.col(f"c{i}"), F.col(f"s{i}") * F.col("sy"))
        ok = (F.col("n") >= 2) & (F.col(f"s{i}") != 0) & (F.col("sy") != 0) & is_finite(r)
        entries.append(F.struct(F.lit(i + 1).alias("ordinal"),
                                F.get("names", i).alias("feature"), F.when(ok, r).alias("r")))
    corrs = stats.select("upload_id", F.element_at("names", -1).alias("target"),
                         F.inline(F.array(*entries))).where(F.col("feature").isNotNull())
    key = F.when(F.col("r").isNotNull(), F.struct(F.abs("r"), -F.col("ordinal")))
    best = corrs.groupBy("upload_id", "target").agg(
        F.max_by(F.struct("feature", "r"), key).alias("b"))
    numeric = parsed.columns.groupBy("upload_id").agg(
        F.count_if("is_numeric").alias("k"),
        F.max_by("column_name", F.when(F.col("is_numeric"), F.col("ordinal"))).alias("last"))
    return (numeric.where(F.col("k") >= 2).join(best, "upload_id", "left")
            .select("upload_id", F.coalesce("target", "last").alias("target"),
                    F.coalesce(F.col("b.feature"), F.lit("none")).alias("strongest"),
                    F.coalesce(F.col("b.r"), F.lit(0.0)).alias("r")))


def upload_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_correlations(_parsed(spark, data_dir))


def _scaling(spark, data_dir):
    """The timing list of every request: its lines that timed all fits together."""
    lines = timing.clean_lines(tables.timing_runs(spark, data_dir)).where("workload = 'fit_all' AND request_id IS NOT NULL")
    return timing.scaling_metrics(lines, by=("request_id",)).select("request_id", "cores", "time", "speedup", "efficiency")


def _run_analyses(spark, data_dir, state_dir):
    return upload_runs.run_upload_analyses(tables.run_requests(spark, data_dir), _uploads(spark, data_dir),
                                           _scaling(spark, data_dir), state_dir)


def upload_analysis_runs(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The analysis of every request; with the ``state_dir`` of an earlier call only what that left undone."""
    found = _run_analyses(spark, data_dir, state_dir or run_folder(spark, "upload_analysis_runs"))
    return found.select(*upload_runs.RESULT_COLUMNS)


def upload_report_documents(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The complete report of every request that can be run, as read back from the written documents."""
    state_dir = state_dir or run_folder(spark, "upload_report_documents")
    _run_analyses(spark, data_dir, state_dir)
    m = "mlresults"
    entry = "array<struct<cores:int,time:double,speedup:double,efficiency:double>>"
    fields = {"filename": "dataset.filename", "rows": "dataset.rows", "columns": "int(dataset.columns)", "cleanrows": "statistics.cleanrows",
              "clusters": "int(options.clusters)", "trees": "int(options.trees)", "testsplit": "int(options.testsplit)",
              "lr_rmse": f"{m}.linearregression.rmse", "lr_r2": f"{m}.linearregression.r2", "lr_time": f"{m}.linearregression.time",
              "km_wssse": f"{m}.kmeans.wssse", "km_time": f"{m}.kmeans.time", "rf_rmse": f"{m}.randomforest.rmse",
              "rf_r2": f"{m}.randomforest.r2", "rf_time": f"{m}.randomforest.time", "strongest": f"{m}.correlation.strongest",
              "strongest_value": f"{m}.correlation.value", "benchmark": f"cast(benchmark as {entry})"}
    return upload_runs.read_documents(spark, state_dir).select(
        "request_id", *[F.expr(path).alias(name) for name, path in fields.items()])


def upload_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return upload_runs.request_importances(tables.run_requests(spark, data_dir), _uploads(spark, data_dir))
