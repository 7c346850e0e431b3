"""The analysis of one table: profile, clean, split, fit, correlate, report.

:func:`prepared` writes the cleaned, packed and split rows once to the state
folder and reads them back, so the model fits (which scan their input many times) and
the scoring of both sides all read the same rows without rescanning the source
and survive the loss of an executor.
"""

from __future__ import annotations

import os
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.columns import numeric_fields, qcol
from cairn.operators import clustering, correlation, prepare, regression
from cairn.session import materialise
from cairn.sources import files

DEFAULT_CLUSTERS = 3
DEFAULT_TREES = 20
DEFAULT_TEST_PCT = 20


def validate_options(clusters, trees, test_pct) -> None:
    """Stop before any work when an option is missing or out of its range."""
    if clusters is None or trees is None or test_pct is None:
        raise ValueError("clusters, trees and test_pct are required")
    if not 2 <= clusters <= 10:
        raise ValueError("clusters must lie within 2-10")
    if not 10 <= trees <= 100:
        raise ValueError("trees must lie within 10-100")
    if not 10 <= test_pct <= 40:
        raise ValueError("test_pct must lie within 10-40")


def _spread(df: DataFrame) -> DataFrame:
    """Give a small single-file input enough partitions to use every core."""
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


@dataclass
class Prepared:
    roles: prepare.Roles
    rows: DataFrame  # keep columns, features, label, point, side

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("side") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("side") == "test")

    def release(self) -> None:
        self.rows.unpersist()


def prepared(df: DataFrame, test_pct: float | None = DEFAULT_TEST_PCT, seed: int = 42,
             keep=("plot_id",), roles: prepare.Roles | None = None) -> Prepared:
    """Clean rows packed for the models, tagged by side and written once."""
    roles = roles or prepare.select_roles(df)
    clean = prepare.drop_incomplete(df)
    keep = [k for k in keep if k in df.columns]
    rows = prepare.assemble_features(clean, roles, keep=keep)
    rows = rows.withColumn("point", F.slice("features", 1, 2))
    if test_pct is not None:
        rows = prepare.train_test_split(rows, test_pct, seed)
    else:
        rows = rows.withColumn("side", F.lit("train"))
    rows = materialise(_spread(rows), "prepared")
    return Prepared(roles, rows)


def fit_linear(p: Prepared):
    return regression.linear_fit(p.train)


def fit_forest(p: Prepared, trees: int, seed: int = 42):
    return regression.forest_fit(p.train, trees, seed)


def fit_kmeans(p: Prepared, k: int, seed: int = 42):
    return clustering.kmeans_fit(p.rows, k, seed)


def _r(v, places):
    return None if v is None else round(v, places)


def run_analysis(df: DataFrame, name: str, clusters: int, trees: int, test_pct: int,
                 roles: prepare.Roles | None = None, seed: int = 42) -> dict:
    """The whole analysis of one table as a nested report (a Python dict).

    Statistics are computed by Spark aggregates; the three fits are timed.
    RMSE and WSSSE are rounded to 2 places, R² and r to 4, as in saved reports.
    """
    validate_options(clusters, trees, test_pct)
    spark = df.sparkSession
    shape = df.agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(prepare.complete_predicate(df)).alias("c")).first()
    n_numeric = len(numeric_fields(df))
    p = prepared(df, test_pct, seed, keep=(), roles=roles)
    try:
        t0 = time.perf_counter()
        coefs = fit_linear(p)
        lr = regression.regression_metrics(regression.linear_predict(coefs, p.test)).first()
        t_lr = time.perf_counter() - t0

        t0 = time.perf_counter()
        centres = fit_kmeans(p, clusters, seed)
        wssse = clustering.kmeans_cost(p.rows, centres).first()["wssse"] if centres else None
        t_km = time.perf_counter() - t0

        t0 = time.perf_counter()
        forest = fit_forest(p, trees, seed)
        rf = regression.regression_metrics(regression.forest_predict(forest, p.test)).first()
        t_rf = time.perf_counter() - t0

        clean = prepare.drop_incomplete(df)
        best = correlation.strongest_predictor(
            correlation.target_correlations(clean, p.roles)).first()
    finally:
        p.release()
    cores = spark.sparkContext.defaultParallelism
    total = t_lr + t_km + t_rf
    bench = [{"cores": cores, "time": round(total, 2),
              "speedup": 1.0 if cores == 1 else None,
              "efficiency": 100.0 if cores == 1 else None}]
    finite = regression._finite
    return {
        "dataset": {"filename": name, "rows": shape["n"], "columns": len(df.columns)},
        "options": {"clusters": clusters, "trees": trees, "testsplit": test_pct},
        "statistics": {"numrows": shape["n"], "numcols": len(df.columns),
                       "numericcols": n_numeric, "cleanrows": shape["c"]},
        "mlresults": {
            "linearregression": {"rmse": _r(lr["rmse"], 2), "r2": _r(lr["r2"], 4),
                                 "time": round(t_lr, 2)},
            "kmeans": {"wssse": _r(finite(wssse), 2), "clusters": clusters,
                       "time": round(t_km, 2)},
            "randomforest": {"rmse": _r(rf["rmse"], 2), "r2": _r(rf["r2"], 4), "trees": trees,
                             "time": round(t_rf, 2)},
            "correlation": {"strongest": best["feature"], "value": _r(best["r"], 4)},
        },
        "benchmark": bench,
    }


def fit_all(df: DataFrame, clusters: int, trees: int, seed: int = 42,
            roles: prepare.Roles | None = None) -> DataFrame:
    """Fit the three models on all clean rows (no split) and report training fit.

    One row per model with the rows used and its training cost: RMSE for the
    regressors, within-cluster sum of squares for k-means.
    """
    spark = df.sparkSession
    p = prepared(df, None, seed, keep=(), roles=roles)
    try:
        n = p.rows.count()
        coefs = fit_linear(p) if n > 0 else None
        lr = regression.regression_metrics(regression.linear_predict(coefs, p.rows)).first()
        centres = fit_kmeans(p, clusters, seed) if n > 0 else []
        wssse = clustering.kmeans_cost(p.rows, centres).first()["wssse"] if centres else None
        forest = fit_forest(p, trees, seed) if n > 0 else None
        rf = regression.regression_metrics(
            regression.forest_predict(forest, p.rows)).first() if forest else None
    finally:
        p.release()
    finite = regression._finite
    rows = [("linear", n, finite(lr["rmse"])), ("kmeans", n, finite(wssse)),
            ("forest", n, finite(rf["rmse"]) if rf else None)]
    return spark.createDataFrame(rows, "model string, n_rows bigint, train_cost double")


def report_row_schema() -> str:
    return ("filename string, numrows bigint, numcols int, numericcols int, cleanrows bigint, "
            "clusters int, trees int, testsplit int, lr_rmse double, lr_r2 double, "
            "kmeans_wssse double, rf_rmse double, rf_r2 double, strongest string, "
            "strongest_r double")


def report_row(report: dict) -> tuple:
    d, o, s, m = report["dataset"], report["options"], report["statistics"], report["mlresults"]
    return (d["filename"], s["numrows"], s["numcols"], s["numericcols"], s["cleanrows"],
            o["clusters"], o["trees"], o["testsplit"], m["linearregression"]["rmse"],
            m["linearregression"]["r2"], m["kmeans"]["wssse"], m["randomforest"]["rmse"],
            m["randomforest"]["r2"], m["correlation"]["strongest"], m["correlation"]["value"])


def qcols(names):
    return [qcol(n) for n in names]


def report_frame(spark, report: dict) -> DataFrame:
    """The report dict as a one-row DataFrame with the saved-report schema."""
    from cairn.operators.reports import REPORT_SCHEMA

    d, o, s, m = report["dataset"], report["options"], report["statistics"], report["mlresults"]
    row = (
        (d["filename"], d["rows"], d["columns"]),
        (o["clusters"], o["trees"], o["testsplit"]),
        (s["numrows"], s["numcols"], s["numericcols"], s["cleanrows"]),
        ((m["linearregression"]["rmse"], m["linearregression"]["r2"],
          m["linearregression"]["time"]),
         (m["kmeans"]["wssse"], m["kmeans"]["clusters"], m["kmeans"]["time"]),
         (m["randomforest"]["rmse"], m["randomforest"]["r2"], m["randomforest"]["trees"],
          m["randomforest"]["time"]),
         (m["correlation"]["strongest"], m["correlation"]["value"])),
        [(b["cores"], b["time"], b["speedup"], b["efficiency"]) for b in report["benchmark"]],
    )
    return spark.createDataFrame([row], REPORT_SCHEMA)


def save_report(spark, report: dict, out_dir: str) -> None:
    """Write the report as one JSON document and its timings as a headed CSV.

    Both writes use an explicit overwrite mode; NULL fields are written as null.
    """
    frame = report_frame(spark, report)
    frame.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false") \
        .json(f"{out_dir}/report")
    frame.select(F.inline("benchmark")).select("cores", "time", "speedup", "efficiency") \
        .coalesce(1).write.mode("overwrite").option("header", "true").csv(f"{out_dir}/timings")


def analyse_file(spark, path: str, clusters: int, trees: int, test_pct: int, out_dir: str,
                 format: str | None = None, seed: int = 42, **options) -> dict:
    """Load a dataset file by its suffix, run the whole analysis and save its report.

    ``path`` may be one file or a folder of part files; ``format`` overrides the
    suffix and ``options`` pass through to the reader.
    """
    df = files.load_table(spark, path, format, **options)
    report = run_analysis(df, os.path.basename(path.rstrip("/")), clusters, trees, test_pct,
                          seed=seed)
    save_report(spark, report, out_dir)
    return report


def time_fits(p: Prepared, clusters: int, trees: int, seed: int = 42) -> float:
    """Wall time of the three fits (linear, k-means, forest) on all prepared rows."""
    t0 = time.perf_counter()
    regression.linear_fit(p.rows)
    clustering.kmeans_fit(p.rows, clusters, seed)
    regression.forest_fit(p.rows, trees, seed)
    return time.perf_counter() - t0


#: Rows that one task of the timing sweep holds at most.
SWEEP_TASK_ROWS = 1_000_000


def benchmark_sweep(df: DataFrame, clusters: int, trees: int, cores=(1, 2, 4, 8),
                    seed: int = 42) -> DataFrame:
    """Time the three fits with the rows spread over 1, 2, 4 and 8 shares of partitions.

    The partition count bounds how many tasks each fit stage runs at once, so
    it plays the part of the core count. A share is one partition, or on larger
    tables as many as keep ``SWEEP_TASK_ROWS`` rows or fewer in each, so no task
    ever holds the whole table. Speedup and efficiency are derived from the
    one-share time as in the run log.
    """
    spark = df.sparkSession
    p = prepared(df, None, seed, keep=())
    rows = []
    try:
        share = max(1, -(-p.rows.count() // SWEEP_TASK_ROWS))
        for n in cores:
            spread = Prepared(p.roles, materialise(p.rows.repartition(n * share), "spread"))
            rows.append((n, time_fits(spread, clusters, trees, seed)))
    finally:
        p.release()
    base = dict(rows).get(1)
    out = [(n, t, (base / t) if base else None, (100.0 * base / t / n) if base else None)
           for n, t in rows]
    return spark.createDataFrame(out, "cores int, time double, speedup double, efficiency double")
