"""Report revisions and timing drift on small made-up reports."""

import datetime as dt
import json
import math

import pytest

from cairn.operators import reports
from cairn.plans import logs


def _body(lr_r2, lr_time=None, entries=()):
    models = {"linearregression": {"rmse": 1.0, "r2": lr_r2, "time": lr_time}, "randomforest": {"r2": 0.5}}
    return json.dumps({"mlresults": models, "benchmark": [{"cores": c, "time": t} for c, t in entries]})


def _reports(spark, rows):
    """Rows of (report_id, request_id, day, body)."""
    rows = [(i, r, dt.datetime(2024, 1, day), "p", body) for i, r, day, body in rows]
    return reports.parse_reports(spark.createDataFrame(
        rows, "report_id long, request_id long, written_at timestamp, path string, body string"))


def test_late_reports_correct_their_neighbours(spark, tmp_path):
    rows = [(1, 7, 1, _body(0.25)), (2, 7, 5, _body(0.75)), (3, 7, 3, _body(math.nan)), (4, 7, 5, _body(1.0)),
            (5, 8, 2, _body(0.5)), (6, None, 2, _body(0.5)), (7, 7, 6, "{")]
    parts = [rows[:2], rows[1:3] + rows[4:], rows[3:4]]
    for batch, part in enumerate(parts):
        found = logs.merge_report_revisions(spark, reports.flatten(_reports(spark, part)), str(tmp_path), batch)
    got = {r["report_id"]: (r["revision"], r["valid_to"] and r["valid_to"].day, r["lr_r2_change"]) for r in found.collect()}
    assert got == {1: (1, 3, None), 3: (2, 5, None), 2: (3, 5, None), 4: (4, None, 0.25), 5: (1, None, None)}


def test_drift_pairs_lines_with_the_current_report(spark):
    parsed = _reports(spark, [(1, 7, 1, _body(0.1, 99.0)), (2, 7, 2, _body(0.1, 4.0, [(1, 10.0), (2, 6.0), (2, 7.0), (4, None)])),
                              (3, 8, 1, _body(0.1, math.inf))])
    lines = spark.createDataFrame(
        [(7, "linear_regression", 1, 3.0), (7, "linear_regression", 8, 2.0), (7, "fit_all", 1, 9.0), (7, "fit_all", 2, 8.0),
         (7, "fit_all", 2, 5.0), (7, "fit_all", 4, 1.0), (7, "profile", 1, 1.0), (7, "kmeans", 1, 1.0),
         (8, "linear_regression", 1, 1.0), (9, "fit_all", 1, 1.0)], "request_id long, workload string, cores int, seconds double")
    got = {(r["request_id"], r["workload"]): tuple(r)[2:] for r in reports.timing_drift(parsed, lines).collect()}
    assert got == {(7, "linear_regression"): (2, 2, 4.0, 2.5, 1.5),
                   (7, "fit_all"): (2, 3, pytest.approx(22 / 3), pytest.approx(22 / 3), pytest.approx(0, abs=1e-12))}
