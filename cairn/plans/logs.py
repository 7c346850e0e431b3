"""Jobs over the service's logs: timing lines, saved reports and analysis requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import reports as rep
from cairn.operators import requests as req
from cairn.operators import timing
from cairn.session import run_folder
from cairn.sources import tables
from cairn.sources.store import BatchLog, one_file_each

# ---- timing log -------------------------------------------------------------------


def scaling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return timing.scaling_metrics(timing.clean_lines(tables.timing_runs(spark, data_dir)))


def request_scaling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = timing.clean_lines(tables.timing_runs(spark, data_dir))
    return timing.scaling_metrics(lines.where(F.col("request_id").isNotNull()), by=("request_id",))


def workload_timing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return timing.workload_timing_quantiles(timing.clean_lines(tables.timing_runs(spark, data_dir)))


def validate_timing_log(log: DataFrame, out_dir: str) -> DataFrame:
    """Write valid lines once each to ``clean`` and the rest with reasons to ``quarantine``."""
    checked = timing.timing_log_validation(log)
    checked.write.mode("overwrite").parquet(f"{out_dir}/checked")
    stored = log.sparkSession.read.parquet(f"{out_dir}/checked")
    stored.where("valid").drop("valid", "reason").write.mode("overwrite").parquet(f"{out_dir}/clean")
    stored.where("NOT valid").drop("valid").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return stored


def timing_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "timing_log_validation")
    return validate_timing_log(tables.timing_runs(spark, data_dir), out)


# ---- reports ----------------------------------------------------------------------


def _parsed(spark, data_dir):
    return rep.parse_reports(tables.run_reports(spark, data_dir))


def load_report_archive(reports: DataFrame, out_dir: str) -> DataFrame:
    """Flat rows of readable reports; empty and malformed bodies go to ``quarantine``."""
    parsed = rep.parse_reports(reports)
    rep.unreadable(parsed).select("report_id", "request_id", "written_at", "path", "body",
                                  F.col("status").alias("reason")) \
        .write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return rep.flatten(parsed)


def report_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "report_archive_load")
    return load_report_archive(tables.run_reports(spark, data_dir), out)


def report_timings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.timings(_parsed(spark, data_dir))


def report_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.quarantine(_parsed(spark, data_dir))


def report_speedup_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.speedup_recheck(_parsed(spark, data_dir))


def report_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.monthly_trend(rep.flatten(_parsed(spark, data_dir)))


def _merge_batch(spark: SparkSession, flat: DataFrame, table_dir: str, batch: int, merge) -> DataFrame:
    """Store ``merge(stored table or None, flat)`` at ``table_dir`` as version ``batch`` and read it back."""
    log = BatchLog(spark, table_dir)
    done = log.committed()
    stored = spark.read.parquet(f"{log.data_path}/batch={done[-1][0]}") if done else None
    log.write(batch, merge(stored, flat))
    return spark.read.parquet(f"{log.data_path}/batch={batch}")


def upsert_reports(spark: SparkSession, flat: DataFrame, table_dir: str, batch: int) -> DataFrame:
    """Merge reports into the current-report table at ``table_dir`` as version ``batch``.

    The stored table is replaced by a new version; an incoming report replaces
    the stored one for its request only when it is newer.
    """
    return _merge_batch(spark, flat, table_dir, batch, rep.merge_current)


def merge_report_revisions(spark: SparkSession, flat: DataFrame, table_dir: str, batch: int) -> DataFrame:
    """Merge reports into the stored revisions at ``table_dir`` as version ``batch``; returns the whole history."""
    return rep.revision_history(_merge_batch(spark, flat, table_dir, batch, rep.merge_revisions))


def report_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "report_revision_history")
    return merge_report_revisions(spark, rep.flatten(_parsed(spark, data_dir)), f"{out}/revisions", 0)


def report_timing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = timing.timing_log_validation(tables.timing_runs(spark, data_dir)).where("valid")
    return rep.timing_drift(_parsed(spark, data_dir), lines)


def report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "report_upsert")
    return upsert_reports(spark, rep.flatten(_parsed(spark, data_dir)), f"{out}/current", 0)


def current_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.current_reports(rep.flatten(_parsed(spark, data_dir)))


def report_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.model_leaderboard(current_reports(spark, data_dir))


MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

EXPORT_SCHEMA = ("request_id bigint, report_id bigint, written_at timestamp, "
                 + rep.REPORT_SCHEMA)


def export_reports(parsed: DataFrame, out_dir: str) -> DataFrame:
    """Write each request's current report as a JSON document, timings as headed CSV.

    Documents keep NULL fields (``ignoreNullFields`` off) and NaN or infinite
    values; both writes overwrite, so exporting twice gives the same files.
    Returns what reading the documents back by field name gives.
    """
    spark = parsed.sparkSession
    current = rep.current_reports(rep.flatten(parsed)).select("report_id")
    docs = parsed.join(current, "report_id", "left_semi")
    documents = rep.report_documents(docs)
    documents.write.mode("overwrite").option("ignoreNullFields", "false") \
        .option("timestampFormat", MICROSECONDS) \
        .json(f"{out_dir}/reports")
    lists = docs.select("request_id", F.inline("doc.benchmark")).select("request_id", "cores", "time", "speedup", "efficiency")
    one_file_each(lists, "request_id").mode("overwrite").option("header", "true").csv(f"{out_dir}/timings")
    back = spark.read.schema(EXPORT_SCHEMA).option("allowNonNumericNumbers", "true") \
        .option("timestampFormat", MICROSECONDS) \
        .json(f"{out_dir}/reports")
    flat = back.select("request_id", "report_id", "written_at",
                       *[F.col(path).alias(name) for name, path in rep.FLAT_FIELDS])
    return flat.select(*rep.CURRENT_COLUMNS)


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "report_export")
    return export_reports(_parsed(spark, data_dir), out)


# ---- requests ---------------------------------------------------------------------


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "request_validation")
    return req.write_validation(
        req.validate(tables.run_requests(spark, data_dir), tables.dataset_uploads(spark, data_dir)),
        tables.run_requests(spark, data_dir), out)


def request_run_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = tables.run_requests(spark, data_dir)
    return req.run_sharing(req.validate(requests, tables.dataset_uploads(spark, data_dir)), requests)


def request_report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.report_coverage(tables.run_requests(spark, data_dir),
                               rep.flatten(_parsed(spark, data_dir)),
                               tables.timing_runs(spark, data_dir))


def analysis_restart(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The valid requests without a report. Finished ones are recorded in ``state_dir``, so that later calls skip them."""
    log = BatchLog(spark, f"{state_dir or run_folder(spark, 'analysis_restart')}/finished")
    requests = tables.run_requests(spark, data_dir)
    return req.pending(req.validate(requests, tables.dataset_uploads(spark, data_dir)), requests,
                       req.record_finished(log, rep.flatten(_parsed(spark, data_dir))))


# ---- report files -----------------------------------------------------------------


def write_report_files(reports: DataFrame, folder: str) -> None:
    """Write the latest body for each path as a file of its own, in a subfolder that names the path."""
    latest = reports.groupBy("path").agg(F.max_by("body", F.struct("written_at", "report_id")).alias("value"))
    one_file_each(latest, "path").text(folder)


def report_folder_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved reports as files, read them back and set damaged ones aside."""
    out = run_folder(spark, "report_folder_read")
    write_report_files(tables.run_reports(spark, data_dir), f"{out}/files")
    read = rep.read_reports(spark, f"{out}/files", name="path")
    read.where("NOT readable").select("path", "body").write.parquet(f"{out}/damaged")
    return read.drop("body")
