"""Analyses per request on made-up uploads: shared runs, importances, reports, and a stop between two writes."""

import datetime as dt

import pytest

from cairn import session
from cairn.operators import reports


@pytest.fixture(scope="module")
def tables(spark):
    lines = ["a,b,name,c,y"] + [f"{i % 17},{i % 5},n{i},{i % 7},{10 * (i % 17 > 8) + 0.01 * (i % 5)}" for i in range(400)]
    uploads = spark.createDataFrame([(1, "one.csv", "\n".join(lines)), (2, "flat.csv", "a,y\n" + "1,5\n2,5\n" * 20), (3, "text.csv", "t\nx")],
                                    "upload_id long, filename string, content string")
    when = dt.datetime(2024, 1, 1)
    requests = [(1, 1, 3, 20, 20, None, None), (2, 1, 3, 20, 20, None, None), (3, 1, 3, 20, 20, "c", ["b", "a", "a", None, "name"]),
                (4, 1, 3, 20, 20, None, ["name"]), (5, 2, 2, 10, 20, None, None), (6, 3, 2, 10, 20, None, None), (7, 1, 99, 10, 20, None, None),
                (8, None, 2, 10, 20, None, None)]
    requests = spark.createDataFrame([(*r, when) for r in requests], "request_id long, upload_id long, clusters int, trees int, test_pct int, "
                                     "target_column string, feature_columns array<string>, requested_at timestamp")
    scaling = spark.createDataFrame([(1, 2, 1.234, 1.555, 77.77), (1, 1, 2.0, 1.0, 100.0)],
                                    "request_id long, cores int, time double, speedup double, efficiency double")
    return requests, uploads, scaling


def test_reports_are_read_from_a_folder(spark):
    body = '{"dataset": {"filename": "f.csv", "rows": 3, "columns": 2},\n  "mlresults": {"kmeans": {"wssse": NaN, "clusters": 3}}, "benchmark": []}'
    texts = {"a=1/x.json": body, "007": body.replace("\n", ""), "cut": body[:60], "": "", "two": body + body}
    files = spark.createDataFrame([(p, t, 1) for p, t in texts.items()], "path string, value string, n int").drop("n")
    folder = session.run_folder(spark, "report-files-test")
    files.repartition("path").write.partitionBy("path").text(folder)
    found = {r["path"]: r for r in reports.read_reports(spark, folder, name="path").collect()}
    assert {p: r["readable"] for p, r in found.items()} == {"a=1/x.json": True, "007": True, "cut": False, "": False, "two": False}
    assert found["007"]["rows"] == 3 and found["007"]["benchmark"] == [] and found["007"]["clusters"] == 3 and found["cut"]["filename"] is None
    assert {p: r["body"] for p, r in found.items()} == texts
    assert reports.read_reports(spark, f"{folder}/path=007").first()["path"].endswith(".txt")
