"""Saved reports: exact round trip from report to JSON body and back, and upserts."""

import datetime as dt
import json
import pathlib

from pyspark.sql import functions as F

from cairn import session
from cairn.operators import reports as rep
from cairn.plans import analysis


def _report(name, lr_r2, rf_r2, bench):
    return {
        "dataset": {"filename": name, "rows": 100, "columns": 5},
        "options": {"clusters": 3, "trees": 20, "testsplit": 20},
        "statistics": {"numrows": 100, "numcols": 5, "numericcols": 4, "cleanrows": 90},
        "mlresults": {
            "linearregression": {"rmse": 1.5, "r2": lr_r2, "time": 0.4},
            "kmeans": {"wssse": 12.25, "clusters": 3, "time": 0.2},
            "randomforest": {"rmse": 1.25, "r2": rf_r2, "trees": 20, "time": 1.1},
            "correlation": {"strongest": "elevation", "value": -0.5},
        },
        "benchmark": bench,
    }


def _bodies(spark):
    bench = [{"cores": 1, "time": 4.0, "speedup": 1.0, "efficiency": 100.0},
             {"cores": 4, "time": 2.0, "speedup": 2.0, "efficiency": 50.0}]
    docs = {
        "r1": _report("a.csv", 0.5, 0.6, bench),
        "r2": _report("a.csv", 0.7, 0.8, bench[:1]),
        "r3": _report("b.json", 0.1, None, []),
    }
    bodies = {k: analysis.report_frame(spark, d).toJSON().first() for k, d in docs.items()}
    # Made-up damaged bodies for the test: blank, cut short, one section missing.
    missing = json.loads(bodies["r3"])
    del missing["benchmark"]
    bodies.update({"r4": "  ", "r5": bodies["r1"][:40], "r6": json.dumps(missing)})
    t0 = dt.datetime(2026, 1, 1)
    meta = {"r1": ("q1", 0), "r2": ("q1", 5), "r3": ("q2", 1), "r4": ("q2", 9),
            "r5": ("q3", 2), "r6": ("q3", 3)}
    rows = [(k, meta[k][0], t0 + dt.timedelta(days=meta[k][1]), f"/reports/{k}.json", b)
            for k, b in bodies.items()]
    df = spark.createDataFrame(
        rows, "report_id string, request_id string, written_at timestamp, path string, body string")
    return docs, df


def test_parse_round_trip_and_status(spark):
    docs, df = _bodies(spark)
    parsed = rep.parse_reports(df)
    status = {r["report_id"]: r["status"] for r in parsed.collect()}
    assert status == {"r1": "ok", "r2": "ok", "r3": "ok", "r4": "empty", "r5": "malformed",
                      "r6": "missing_section"}
    flat = {r["report_id"]: r for r in rep.flatten(parsed).collect()}
    assert set(flat) == {"r1", "r2", "r3", "r6"}
    for k, d in docs.items():
        row = flat[k]
        assert row["filename"] == d["dataset"]["filename"]
        assert row["lr_r2"] == d["mlresults"]["linearregression"]["r2"]
        assert row["rf_r2"] == d["mlresults"]["randomforest"]["r2"]
        assert row["km_wssse"] == d["mlresults"]["kmeans"]["wssse"]
        assert row["n_timings"] == len(d["benchmark"])
    assert flat["r6"]["n_timings"] is None
    t = rep.timings(parsed).where(F.col("report_id") == "r1").orderBy("position").collect()
    assert [(r["cores"], r["time"], r["speedup"]) for r in t] == [(1, 4.0, 1.0), (4, 2.0, 2.0)]
    reasons = {r["report_id"]: r["reason"] for r in rep.quarantine(parsed).collect()}
    assert reasons == {"r4": "empty", "r5": "malformed", "r6": "missing_section"}


def test_a_filter_on_the_status_parses_each_body_once(spark, capsys):
    _, df = _bodies(spark)
    rep.parse_reports(df).where("status = 'ok'").select("report_id").explain()
    assert capsys.readouterr().out.count("from_json") <= 2  # the test for one element, and its keys


def test_current_report_is_latest_and_merge_is_order_free(spark):
    _, df = _bodies(spark)
    flat = rep.flatten(rep.parse_reports(df))
    cur = {r["request_id"]: r["report_id"] for r in rep.current_reports(flat).collect()}
    assert cur == {"q1": "r2", "q2": "r3", "q3": "r6"}
    early = flat.where(F.col("report_id").isin("r2", "r3"))
    late = flat.where(~F.col("report_id").isin("r2", "r3"))
    a = rep.merge_current(rep.merge_current(None, early), late)
    b = rep.merge_current(rep.merge_current(None, late), early)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert {r["request_id"]: r["report_id"] for r in a.collect()} == cur
