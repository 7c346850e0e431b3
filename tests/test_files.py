"""Dataset files read by path: exact round trips through each reader."""

import json

import pytest

from cairn.plans import analysis
from cairn.sources import files

# Small made-up rows; the second and fourth hold missing values.
ROWS = [(1, 2.5, "a"), (2, None, "b"), (3, 4.0, "c"), (None, 1.0, None), (5, 7.5, "e")]
SCHEMA = "id int, x double, tag string"


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, v) for v in r))


@pytest.mark.parametrize("suffix,sep", [(".csv", ","), (".txt", "\t"), (".tsv", "\t"),
                                        (".CSV", ",")])
def test_delimited_round_trip(spark, tmp_path, suffix, sep):
    path = str(tmp_path / f"data{suffix}")
    spark.createDataFrame(ROWS, SCHEMA).write.option("header", True).option("sep", sep).csv(path)
    got = files.load_table(spark, path)
    assert got.columns == ["id", "x", "tag"]
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["int", "double", "string"]
    assert _sorted(got.collect()) == _sorted(ROWS)


def test_unknown_suffix_reads_comma_separated(spark, tmp_path):
    path = tmp_path / "data.dat"
    path.write_text("id,x\n1,2.0\n2,\n")
    got = files.load_table(spark, str(path))
    assert _sorted(got.collect()) == _sorted([(1, 2.0), (2, None)])


def test_whole_document_json_gives_one_row_per_element(spark, tmp_path):
    path = tmp_path / "data.json"
    path.write_text(json.dumps([{"id": 1, "x": 2.5}, {"id": 2, "x": None}, {"id": 3}], indent=2))
    got = files.load_table(spark, str(path))
    assert sorted(got.columns) == ["id", "x"]
    assert _sorted(got.select("id", "x").collect()) == _sorted([(1, 2.5), (2, None), (3, None)])


def test_json_lines(spark, tmp_path):
    path = tmp_path / "data.jsonl"
    path.write_text('{"id": 1, "x": 2.5}\n{"id": 2}\n{"id": 3, "x": 1.0}\n')
    got = files.load_table(spark, str(path))
    assert _sorted(got.select("id", "x").collect()) == _sorted([(1, 2.5), (2, None), (3, 1.0)])
    # The same file read as one whole document keeps only its first record.
    first = files.read_json(spark, str(path), multiline=True)
    assert first.count() == 1


def test_schema_skips_inference(spark, tmp_path):
    path = str(tmp_path / "data.csv")
    spark.createDataFrame(ROWS, SCHEMA).write.option("header", True).csv(path)
    got = files.load_table(spark, path, schema="id long, x string, tag string")
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["bigint", "string", "string"]


def test_unknown_format_is_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        files.load_table(spark, str(tmp_path / "x"), format="xml")


def test_analyse_file_saves_a_readable_report(spark, tmp_path):
    rows = [(i, float(i % 7), float(i % 5), float(2 * (i % 7) + (i % 5))) for i in range(200)]
    rows += [(200, None, 1.0, 3.0), (201, 2.0, None, 1.0)]
    path = str(tmp_path / "survey.csv")
    spark.createDataFrame(rows, "id int, a double, b double, y double") \
        .write.option("header", True).csv(path)
    out = str(tmp_path / "report")
    report = analysis.analyse_file(spark, path, clusters=2, trees=10, test_pct=20, out_dir=out)
    assert report["statistics"] == {"numrows": 202, "numcols": 4, "numericcols": 4,
                                    "cleanrows": 200}
    # y is an exact linear function of the features, so least squares fits it.
    assert report["mlresults"]["linearregression"]["r2"] > 0.999
    saved = spark.read.json(f"{out}/report").first()
    assert saved["dataset"]["filename"] == "survey.csv"
    assert saved["statistics"]["cleanrows"] == 200
    timings = spark.read.option("header", True).csv(f"{out}/timings")
    assert timings.columns == ["cores", "time", "speedup", "efficiency"]
