"""Whole-table fits on clean rows that hold an infinity (infinities are values)."""

from cairn.operators import clustering, regression

# Made-up rows; one feature value is infinite.
ROWS = [([float(i), float("inf") if i == 3 else float(i % 4)], float(i % 5)) for i in range(60)]


def _df(spark):
    return spark.createDataFrame(ROWS, "features array<double>, label double")


def test_linear_has_no_finite_solution(spark):
    assert regression.linear_fit(_df(spark)) == [None, None, None]


def test_forest_splits_on_infinite_values(spark):
    df = _df(spark)
    model = regression.forest_fit(df, 10)
    scored = regression.forest_predict(model, df)
    assert scored.where("prediction IS NULL").count() == 0
    assert scored.count() == len(ROWS)


def test_kmeans_has_no_finite_centres(spark):
    pts = _df(spark).selectExpr("features AS point")
    centres = clustering.kmeans_fit(pts, 2)
    assert centres == []
    assert clustering.kmeans_cost(pts, centres).first()["wssse"] is None
    assert clustering.kmeans_assign(pts, centres).where("cluster IS NULL").count() == len(ROWS)
