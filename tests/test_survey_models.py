"""Models over survey plots against separate fits and rules worked out by hand."""

import datetime as dt
import hashlib

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cairn import session
from cairn.operators import pipelines, prepare
from cairn.plans import survey_models

RNG = np.random.default_rng(12)
SCHEMA = ", ".join(["plot_id long", "surveyed_at timestamp", "wilderness_area int", "soil_code int",
                    *[f"{c} int" for c in survey_models.MEASUREMENTS], "cover_type int"])


def made_plots(n=1500, first_year=2019):
    """Made-up plots over four years; the cover type follows elevation and soil."""
    rows = []
    for i in range(n):
        x = RNG.integers(0, 1000, 10)
        soil = int(RNG.integers(1, 41))
        when = dt.datetime(first_year + i % 4, 12, 31, 23, 30, tzinfo=dt.timezone.utc)
        rows.append((i, when, int(RNG.integers(1, 5)), soil, *map(int, x), int(1 + x[0] // 200 + (soil > 20))))
    return rows


def test_each_year_equals_a_separate_fit(spark):
    rows = made_plots()
    plots = spark.createDataFrame(rows + rows[:50], SCHEMA)  # some plots are loaded twice
    found = {r["year"]: r for r in survey_models.backtest_years(plots, 10).collect()}
    assert sorted(found) == [2020, 2021, 2022]
    x, y = np.array([r[4:14] for r in rows], float), np.array([r[14] for r in rows], float)
    year = np.array([r[1].year for r in rows])
    for at, r in found.items():
        train, test = year < at, year == at
        assert (r["train_rows"], r["test_rows"]) == (train.sum(), test.sum())
        coefs = np.linalg.lstsq(np.column_stack([np.ones(train.sum()), x[train]]), y[train], rcond=None)[0]
        error = y[test] - coefs[0] - x[test] @ coefs[1:]
        assert r["lr_rmse"] == pytest.approx(np.sqrt((error ** 2).mean()), rel=1e-6)
        assert r["rf_r2"] > 0.7
    earlier = survey_models.backtest_years(plots.where(F.year("surveyed_at") < 2022).repartition(3), 10).collect()
    for r in earlier:  # later plots change nothing
        assert [v for v in r] == pytest.approx([v for v in found[r["year"]]], rel=1e-9)


def test_undetermined_years_have_no_linear_metrics(spark):
    rows = [(i, dt.datetime(2019 + (i > 5), 6, 1, tzinfo=dt.timezone.utc), 1, 1, *[i * k for k in range(10)], i % 3) for i in range(12)]
    row, = survey_models.backtest_years(spark.createDataFrame(rows, SCHEMA), 10).collect()
    assert row["lr_rmse"] is None and row["rf_rmse"] is not None


def test_wide_layout(spark):
    rows = made_plots(900)
    rows += [rows[0], (9001, rows[0][1], None, 3, *[1] * 11), (9002, rows[0][1], 2, 77, *[5] * 10, 2)]
    plots = spark.createDataFrame(rows, SCHEMA)
    features = survey_models.wide_features(plots.where("plot_id IN (1, 9002)").orderBy("plot_id")).select("features").collect()
    for row, vector in zip((rows[1], rows[-1]), features):
        flags = [int(row[2] == c) for c in range(1, 5)] + [int(row[3] == c) for c in range(1, 41)]
        assert vector[0].toArray().tolist() == [*row[4:14], *flags]
    found = survey_models.analyse_wide(plots, 3, 20, 20, session.run_folder(spark, "wide-test")).first()
    assert found[:4] == (902, 55, 55, 901) and found["strongest"] == "elevation"
    assert found["lr_r2"] > 0.85 and found["rf_r2"] > 0.7  # the linear fit needs the soil flags for this
    with pytest.raises(ValueError):
        survey_models.analyse_wide(plots, 1, 20, 20, "unused")


def test_scores_of_a_reloaded_forest(spark):
    rows = made_plots(400)
    open_rows = [(*r[:4], *r[4:14], None) for r in made_plots(40)]
    open_rows = [(1000 + i, *r[1:]) for i, r in enumerate(open_rows)]
    open_rows += [open_rows[0], (2000, *open_rows[1][1:4], None, *open_rows[1][5:])]  # loaded twice; lacks its elevation
    out = session.run_folder(spark, "score-test")
    plots = spark.createDataFrame(rows + open_rows, SCHEMA)
    found = {r["plot_id"]: r["prediction"] for r in survey_models.score_unlabelled(plots, out, 20).collect()}
    assert sorted(found) == list(range(1000, 1040)) and all(1 <= p <= 6 for p in found.values())
    assert [r["plot_id"] for r in spark.read.parquet(f"{out}/incomplete").collect()] == [2000]
    again = pipelines.score(PipelineModel.load(f"{out}/model"), plots.where("plot_id BETWEEN 1000 AND 1039").distinct())
    assert {r["plot_id"]: r["forest"] for r in again.collect()} == found
    clean = pipelines.score(PipelineModel.load(f"{out}/model"), spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert ((clean.forest - clean.cover_type) ** 2).sum() < 0.5 * ((clean.cover_type - clean.cover_type.mean()) ** 2).sum()
    assert {r["prediction"] for r in survey_models.score_unlabelled(spark.createDataFrame(open_rows, SCHEMA), out, 20).collect()} == {None}


def test_lasting_split_ignores_the_layout(spark):
    ids = spark.range(2000).withColumnRenamed("id", "plot_id")
    sides = [{r["plot_id"]: r["side"] for r in prepare.train_test_split(ids.repartition(n), 20, key="plot_id").collect()} for n in (1, 4, 8)]
    bucket = lambda i: int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100
    assert sides[0] == sides[1] == sides[2] == {i: "test" if bucket(i) >= 80 else "train" for i in range(2000)}
    more = {r["plot_id"] for r in prepare.train_test_split(ids, 30, key="plot_id").where("side = 'test'").collect()}
    assert {i for i, side in sides[0].items() if side == "test"} < more
