"""Text after a document, clashing header names and microseconds."""

import datetime

from cairn.operators import reports
from cairn.plans import logs


def test_text_after_a_report_is_malformed(spark):
    bodies = ['{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1} x', '{"a":1}']
    table = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "report_id int, body string")
    status = {r["report_id"]: r["status"] for r in reports.parse_reports(table).collect()}
    assert status == {0: "malformed", 1: "malformed", 2: "malformed", 3: "missing_section"}


def test_export_keeps_microseconds(spark):
    from cairn import session

    # A made-up report.
    body = '{"dataset":{},"options":{},"statistics":{},"mlresults":{},"benchmark":[]}'
    at = datetime.datetime(2024, 1, 1, 12, 0, 0, 123456)
    table = spark.createDataFrame([(1, 1, at, "p", body)],
                                  "report_id long, request_id long, written_at timestamp, path string, body string")
    out = logs.export_reports(reports.parse_reports(table), session.run_folder(spark, "export"))
    assert out.first()["written_at"] == at


# Made-up uploads.
UPLOADS = [(1, "a.csv", "a,b\n1,2\n2,5\n3,7"), (2, "b.json", '[{"x": 1}, {"x": 2.5}]'), (3, "c.json", '[{"x": 1}'), (4, "d.txt", " \n")]


def _parses(frame) -> bool:
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    return "from_csv" in plan or "from_json" in plan
