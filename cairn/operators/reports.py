"""Saved run reports: parsing by field name, quarantine, current report per request.

A report body is JSON text whose five sections are ``dataset``, ``options``,
``statistics``, ``mlresults`` and ``benchmark``. Bodies are parsed where they
lie with ``from_json`` against a declared schema (no inference pass), with
NaN and ±Infinity tokens allowed, so fields are found by name in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.columns import finite_or_null, utc_date

SECTIONS = ("dataset", "options", "statistics", "mlresults", "benchmark")

TIMING_ENTRY = "struct<cores: bigint, time: double, speedup: double, efficiency: double>"

REPORT_SCHEMA = (
    "dataset struct<filename: string, rows: bigint, columns: bigint>, "
    "options struct<clusters: bigint, trees: bigint, testsplit: bigint>, "
    "statistics struct<numrows: bigint, numcols: bigint, numericcols: bigint, cleanrows: bigint>, "
    "mlresults struct<"
    "linearregression: struct<rmse: double, r2: double, time: double>, "
    "kmeans: struct<wssse: double, clusters: bigint, time: double>, "
    "randomforest: struct<rmse: double, r2: double, trees: bigint, time: double>, "
    "correlation: struct<strongest: string, value: double>>, "
    f"benchmark array<{TIMING_ENTRY}>"
)

JSON_OPTIONS = {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}

# Flat columns of a readable report, in output order.
FLAT_FIELDS = [
    ("filename", "dataset.filename"), ("rows", "dataset.rows"), ("columns", "dataset.columns"),
    ("clusters", "options.clusters"), ("trees", "options.trees"),
    ("testsplit", "options.testsplit"), ("numericcols", "statistics.numericcols"),
    ("cleanrows", "statistics.cleanrows"), ("lr_rmse", "mlresults.linearregression.rmse"),
    ("lr_r2", "mlresults.linearregression.r2"), ("km_wssse", "mlresults.kmeans.wssse"),
    ("rf_rmse", "mlresults.randomforest.rmse"), ("rf_r2", "mlresults.randomforest.r2"),
    ("strongest", "mlresults.correlation.strongest"),
    ("strongest_value", "mlresults.correlation.value"),
]

CURRENT_COLUMNS = ["request_id", "report_id", "written_at", "filename", "lr_rmse", "lr_r2",
                   "rf_rmse", "rf_r2", "km_wssse", "strongest", "strongest_value"]


def parse_reports(reports: DataFrame) -> DataFrame:
    """Adds ``doc`` (the parsed body), ``keys`` (its top-level keys) and ``status``.

    status is 'empty' for an empty or blank body, 'malformed' when the body is
    not one complete JSON object, 'missing_section' when a section is absent,
    and 'ok' otherwise. The first two are unreadable.
    """
    body = F.col("body")
    # Inside brackets, text after the object makes a second element or breaks the parse.
    found = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", JSON_OPTIONS)
    keys = F.when(F.size(found) == 1, F.map_keys(F.get(found, 0)))
    one_object = body.rlike(r"^\s*\{[\s\S]*\}\s*$")
    out = reports.withColumn("keys", F.when(one_object, keys))
    # Named once: a filter on the status parses the body again for every mention of the keys.
    lacking = F.array_size(F.array_except(F.array(*map(F.lit, SECTIONS)), F.col("keys")))
    known = F.get(F.array(F.lit("ok"), F.lit("missing_section")), (lacking > 0).cast("int"))
    status = F.when(body.isNull() | body.rlike(r"^\s*$"), "empty").otherwise(F.coalesce(known, F.lit("malformed")))
    return out.withColumn("status", status).withColumn(
        "doc", F.when(F.col("keys").isNotNull(), F.from_json(body, REPORT_SCHEMA, JSON_OPTIONS)))


PAGE_FIELDS = {
    "filename": "dataset.filename", "rows": "dataset.rows", "columns": "dataset.columns",
    "lr_rmse": "mlresults.linearregression.rmse", "lr_r2": "mlresults.linearregression.r2",
    "rf_rmse": "mlresults.randomforest.rmse", "rf_r2": "mlresults.randomforest.r2",
    "clusters": "mlresults.kmeans.clusters", "wssse": "mlresults.kmeans.wssse",
    "strongest": "mlresults.correlation.strongest", "strongest_value": "mlresults.correlation.value",
    "benchmark": "benchmark",
}


def read_reports(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """One row per report file in ``folder``: what a results page shows, found by field name.

    Files may be indented or on one line. A file that is not one complete JSON
    object has ``readable`` false and no fields; it never affects another.
    ``path`` is the file's location, or the value of the partition column ``name``; ``body`` is its text.
    """
    reader = spark.read.schema(f"value string, {name} string") if name else spark.read
    files = reader.text(folder, wholetext=True)
    path = F.coalesce(F.col(name), F.lit("")) if name else F.col("_metadata.file_path")
    parsed = parse_reports(files.select(path.alias("path"), F.regexp_replace("value", r"\n\z", "").alias("body")))
    whole = F.col("status").isin("ok", "missing_section")
    return parsed.select("path", whole.alias("readable"),
                         *[F.when(whole, F.col(f"doc.{field}")).alias(field_name) for field_name, field in PAGE_FIELDS.items()], "body")


def readable(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status").isin("ok", "missing_section"))


def unreadable(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("status").isin("ok", "missing_section"))


def flatten(parsed: DataFrame) -> DataFrame:
    """One flat row per readable report, with ``n_timings`` the benchmark length."""
    bench = F.col("doc.benchmark")
    return readable(parsed).select(
        "report_id", "request_id", "written_at",
        *[F.col(f"doc.{path}").alias(name) for name, path in FLAT_FIELDS],
        F.when(bench.isNotNull(), F.size(bench)).cast("int").alias("n_timings"),
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Reports that cannot be used, with the first reason that applies."""
    return parsed.where(F.col("status") != "ok").select(
        "report_id", "request_id", F.col("status").alias("reason"))


def timings(parsed: DataFrame) -> DataFrame:
    """One row per benchmark entry of every readable report, read by field name."""
    return readable(parsed).select(
        "report_id", F.posexplode("doc.benchmark").alias("pos", "e")
    ).select(
        "report_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("e.cores").alias("cores"), F.col("e.time").alias("time"),
        F.col("e.speedup").alias("speedup"), F.col("e.efficiency").alias("efficiency"),
    )


def speedup_recheck(parsed: DataFrame, speed_tol: float = 0.02, eff_tol: float = 1.0) -> DataFrame:
    """Recompute speedup and efficiency of each entry from the stored times.

    The base is the time of the report's first one-core entry, read from the
    benchmark array itself, so no shuffle is needed.
    """
    base = F.get(F.filter(F.col("doc.benchmark"), lambda e: e["cores"] == 1), 0)["time"]
    rows = readable(parsed).select(
        "report_id", base.alias("base"), F.posexplode("doc.benchmark").alias("pos", "e"))
    t, cores = F.col("e.time"), F.col("e.cores")
    sp = F.when(F.col("base").isNotNull() & t.isNotNull() & (t != 0), F.col("base") / t)
    eff = F.when(sp.isNotNull() & cores.isNotNull() & (cores != 0), sp * 100.0 / cores)
    rows = rows.select("report_id", (F.col("pos") + 1).cast("int").alias("position"),
                       cores.alias("cores"), sp.alias("recomputed_speedup"),
                       eff.alias("recomputed_efficiency"),
                       F.col("e.speedup").alias("s"), F.col("e.efficiency").alias("f"))
    s, f = F.col("s"), F.col("f")
    rs, rf = F.col("recomputed_speedup"), F.col("recomputed_efficiency")
    all_null = s.isNull() & f.isNull() & rs.isNull() & rf.isNull()
    close = (s.isNotNull() & f.isNotNull() & rs.isNotNull() & rf.isNotNull()
             & (F.abs(s - rs) <= speed_tol) & (F.abs(f - rf) <= eff_tol))
    return rows.select("report_id", "position", "cores", "recomputed_speedup",
                       "recomputed_efficiency", F.coalesce(all_null | close, F.lit(False))
                       .alias("consistent"))


def current_reports(flat: DataFrame) -> DataFrame:
    """One row per request_id: its report with the latest written_at (larger id on ties).

    A grouped ``max_by`` rather than a window, so a request with very many
    reports is combined map-side instead of collected into one task. Merging
    the result with more reports again gives the same table in any order.
    """
    cols = [c for c in CURRENT_COLUMNS if c != "request_id"]
    best = F.max_by(F.struct(*cols), F.struct("written_at", "report_id"))
    return (flat.where(F.col("request_id").isNotNull())
            .groupBy("request_id").agg(best.alias("__b"))
            .select("request_id", *[F.col(f"__b.{c}").alias(c) for c in cols]))


def merge_current(current: DataFrame | None, incoming_flat: DataFrame) -> DataFrame:
    """Upsert: a stored current report is replaced only by a newer incoming one."""
    inc = current_reports(incoming_flat)
    if current is None:
        return inc
    return current_reports(current.select(*CURRENT_COLUMNS).unionByName(inc))


REVISION_COLUMNS = ["report_id", "request_id", "written_at", "lr_r2", "rf_r2"]


def merge_revisions(stored: DataFrame | None, incoming_flat: DataFrame) -> DataFrame:
    """Readable reports of known requests, each once, whatever the order or overlap of the batches."""
    incoming = incoming_flat.where(F.col("request_id").isNotNull()).select(*REVISION_COLUMNS)
    both = incoming if stored is None else stored.select(*REVISION_COLUMNS).unionByName(incoming)
    return both.dropDuplicates(["report_id"])


def revision_history(revisions: DataFrame) -> DataFrame:
    """Each report as a dated revision of its request, with the change of both test R² since the one before.

    Numbers, validity and changes follow from the merged reports, so a report
    that arrives late also corrects its neighbours. A change is NULL for the first revision
    and where a value is missing or not finite.
    """
    order = Window.partitionBy("request_id").orderBy("written_at", "report_id")
    change = lambda name: finite_or_null(F.col(name)) - F.lag(finite_or_null(F.col(name))).over(order)
    return revisions.select(
        "report_id", "request_id", F.row_number().over(order).alias("revision"),
        F.col("written_at").alias("valid_from"), F.lead("written_at").over(order).alias("valid_to"),
        change("lr_r2").alias("lr_r2_change"), change("rf_r2").alias("rf_r2_change"))


def timing_drift(parsed: DataFrame, lines: DataFrame) -> DataFrame:
    """Per request and workload, mean fit time in the current report against the mean of the log's lines.

    ``lines`` are valid log lines. A model's lines compare with the time in its
    section, ``fit_all`` lines with the first timing entry of the same core
    count; lines whose report has no finite time for them are left out. Lines
    are summed per core count before they meet the reports, so a request with
    very many lines is combined map-side.
    """
    doc = F.struct("report_id", F.col("doc.mlresults").alias("models"), F.col("doc.benchmark").alias("entries"))
    current = (readable(parsed).where(F.col("request_id").isNotNull())
               .groupBy("request_id").agg(F.max_by(doc, F.struct("written_at", "report_id")).alias("r")))
    logged = lines.groupBy("request_id", "workload", "cores").agg(F.count("*").alias("n"), F.sum("seconds").alias("seconds"))
    workload = F.col("workload")
    same_cores = F.get(F.filter("r.entries", lambda e: e["cores"] == F.col("cores")), 0)["time"]
    time = (F.when(workload == "linear_regression", F.col("r.models.linearregression.time"))
            .when(workload == "kmeans", F.col("r.models.kmeans.time"))
            .when(workload == "random_forest", F.col("r.models.randomforest.time"))
            .when(workload == "fit_all", same_cores))
    pairs = logged.join(current, "request_id").select(
        "request_id", "workload", "n", "seconds", F.col("r.report_id").alias("report_id"), finite_or_null(time).alias("time"))
    means = pairs.where("time IS NOT NULL").groupBy("request_id", "workload", "report_id").agg(
        F.sum("n").alias("lines"), (F.sum(F.col("time") * F.col("n")) / F.sum("n")).alias("reported"),
        (F.sum("seconds") / F.sum("n")).alias("logged"))
    return means.withColumn("drift", F.col("reported") - F.col("logged"))


def monthly_trend(flat: DataFrame) -> DataFrame:
    month = F.trunc(utc_date(F.col("written_at")), "month").alias("month")
    return flat.groupBy(month).agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg(finite_or_null(F.col("lr_r2"))).alias("mean_lr_r2"),
        F.avg(finite_or_null(F.col("rf_r2"))).alias("mean_rf_r2"),
    )


def model_leaderboard(current: DataFrame) -> DataFrame:
    """Per filename: current report count and the best forest R² report."""
    rf = finite_or_null(F.col("rf_r2"))
    lr = finite_or_null(F.col("lr_r2"))
    key = F.when(rf.isNotNull(), F.struct(rf, F.coalesce(lr, F.lit(float("-inf"))),
                                           lr.isNotNull(), -F.col("request_id")))
    best = F.max_by(F.struct(F.col("request_id"), rf.alias("rf"), lr.alias("lr")), key)
    return current.groupBy("filename").agg(
        F.count(F.lit(1)).alias("runs"), best.alias("__b")
    ).select("filename", "runs", F.col("__b.request_id").alias("best_request_id"),
             F.col("__b.rf").alias("rf_r2"), F.col("__b.lr").alias("lr_r2"))


def report_documents(current_full: DataFrame) -> DataFrame:
    """Nested report documents (five sections) with request and report ids alongside."""
    return current_full.select("request_id", "report_id", "written_at", *[
        F.col(f"doc.{s}").alias(s) for s in SECTIONS])
