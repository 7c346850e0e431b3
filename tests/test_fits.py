"""Model fits against direct solutions, on input that is hard for them."""

import numpy as np
from pyspark.sql import functions as F

from cairn.operators import clustering, regression
from cairn.plans import analysis


def rows_of(spark, x, y, groups=None):
    groups = groups if groups is not None else ["a"] * len(y)
    return spark.createDataFrame([(g, list(map(float, r)), float(v)) for g, r, v in zip(groups, x, y)],
                                 "key string, features array<double>, label double")


def test_linear_fit_when_a_feature_is_the_sum_of_others(spark):
    random = np.random.default_rng(1)
    x = random.normal(0, 100, (400, 2))
    x = np.column_stack([x, x.sum(axis=1)])
    y = x @ [1.0, -2.0, 0.5] + random.normal(0, 2, 400)
    coefs = regression.linear_fit(rows_of(spark, x, y))
    full = np.column_stack([np.ones(400), x])
    least = np.sum((y - full @ np.linalg.lstsq(full, y, rcond=None)[0]) ** 2)
    assert np.sum((y - full @ coefs) ** 2) <= least * 1.0001


def test_whole_table_kmeans_ends_at_the_means_of_its_points(spark):
    points = np.random.default_rng(4).uniform(0, 100, (2000, 2))
    table = spark.createDataFrame([(p.tolist(),) for p in points], "point array<double>")
    centres = np.asarray(clustering.kmeans_fit(table, 5))
    nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert max(np.abs(points[nearest == i].mean(axis=0) - c).max() for i, c in enumerate(centres)) < 1e-6


def test_linear_fit_of_more_features_than_a_matrix_takes(spark):
    random = np.random.default_rng(5)
    x = np.zeros((60, 4200))
    x[:, :3] = random.normal(0, 1, (60, 3))
    coefs = regression.linear_fit(rows_of(spark, x, 4 + x[:, :3] @ [1.0, -2.0, 3.0]))
    assert np.allclose(coefs[:4], [4, 1, -2, 3], atol=1e-3) and not any(coefs[4:])


def test_timing_sweep_splits_tables_too_large_for_a_task(spark, monkeypatch):
    seen = []

    def note(p, clusters, trees, seed):
        seen.append([r["n"] for r in p.rows.groupBy(F.input_file_name()).agg(F.count("*").alias("n")).collect()])
        return 1.0

    monkeypatch.setattr(analysis, "SWEEP_TASK_ROWS", 100)
    monkeypatch.setattr(analysis, "time_fits", note)
    table = spark.range(250).select(F.col("id").cast("double").alias("a"), (F.col("id") * 2).cast("double").alias("b"))
    found = analysis.benchmark_sweep(table, 2, 2, cores=(1, 2)).collect()
    assert [len(n) for n in seen] == [3, 6] and all(sum(n) == 250 and max(n) <= 100 for n in seen)
    assert [(r["cores"], r["speedup"], r["efficiency"]) for r in found] == [(1, 1.0, 100.0), (2, 1.0, 50.0)]
