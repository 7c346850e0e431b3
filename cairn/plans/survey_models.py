"""Models over survey plots beyond the plain analysis run: wide layout, back-tests, scoring, lasting splits."""

from __future__ import annotations

import time

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.columns import missing
from cairn.operators import clustering, correlation, grouped, grouped_forest, pipelines, plots, prepare, regression
from cairn.plans import analysis
from cairn.session import materialise, run_folder
from cairn.sources.tables import cover_plots

#: The measurements of the published cover layout, in its order.
MEASUREMENTS = ("elevation", "aspect", "slope", "horiz_dist_hydrology", "vert_dist_hydrology", "horiz_dist_roadways",
                "hillshade_9am", "hillshade_noon", "hillshade_3pm", "horiz_dist_fire_points")
TARGET = "cover_type"
#: Codes that the layout spreads over one flag column each, from 1 up.
CODES = {"wilderness_area": 4, "soil_code": 40}
LAYOUT_COLUMNS = len(MEASUREMENTS) + sum(CODES.values()) + 1


# ---- the wide layout ---------------------------------------------------------------------


def wide_features(rows: DataFrame) -> DataFrame:
    """``features``, the 54 feature columns of the layout as a sparse vector, with label, point and the measurements.

    The flags of a plot are one entry per code, not 44 numbers. A code outside
    the layout has no flag set.
    """
    places = {}
    for code, size in CODES.items():
        valid = F.when(F.col(code).between(1, size), F.col(code) - 1).otherwise(size).cast("double")
        places[f"{code}_at"] = valid.alias(f"{code}_at", metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}})
    placed = rows.select(*MEASUREMENTS, F.col(TARGET).cast("double").alias("label"), *places.values())
    flags = [f"{code}_flags" for code in CODES]
    encoded = OneHotEncoder(inputCols=list(places), outputCols=flags, dropLast=True).fit(placed).transform(placed)
    point = F.array(*[F.col(c).cast("double") for c in MEASUREMENTS[:2]])
    return (VectorAssembler(inputCols=[*MEASUREMENTS, *flags], outputCol="features").transform(encoded)
            .select("features", "label", point.alias("point"), *MEASUREMENTS))


def analyse_wide(df: DataFrame, clusters: int, trees: int, test_pct: int, out_dir: str, seed: int = 42) -> DataFrame:
    """The whole analysis in the wide layout, one row; the report with the time of each fit is saved to ``out_dir``."""
    analysis.validate_options(clusters, trees, test_pct)
    layout = plots.dedupe_plots(df.select("plot_id", *MEASUREMENTS, *CODES, TARGET)).drop("plot_id")
    counts = layout.agg(F.count("*").alias("n"), F.count_if(prepare.complete_predicate(layout)).alias("clean")).first()
    rows = prepare.train_test_split(wide_features(prepare.drop_incomplete(layout)), test_pct, seed)
    rows = materialise(analysis._spread(rows), "wide")
    train, test = rows.where("side = 'train'"), rows.where("side = 'test'")
    seconds, lr, rf, wssse = {}, None, None, None

    started = time.perf_counter()
    if not train.isEmpty():
        # The flags of a code sum to 1, so the coefficients are not unique, but the predictions are.
        model = LinearRegression(solver="normal", maxIter=1000).fit(train)
        lr = regression.regression_metrics(model.transform(test)).first()
    seconds["linearregression"] = time.perf_counter() - started

    started = time.perf_counter()
    if counts["clean"]:
        wssse = clustering.kmeans_cost(rows, clustering.kmeans_fit(rows, clusters, seed)).first()["wssse"]
    seconds["kmeans"] = time.perf_counter() - started

    started = time.perf_counter()
    if not train.isEmpty():
        forest = regression.forest_estimator(trees, seed).setFeaturesCol("features").fit(train)
        rf = regression.regression_metrics(forest.transform(test)).first()
    seconds["randomforest"] = time.perf_counter() - started

    roles = prepare.Roles("label", MEASUREMENTS)
    best = correlation.strongest_predictor(correlation.target_correlations(rows, roles)).first()
    found = {"numrows": counts["n"], "numcols": LAYOUT_COLUMNS, "numericcols": LAYOUT_COLUMNS, "cleanrows": counts["clean"],
             "lr_rmse": lr and lr["rmse"], "lr_r2": lr and lr["r2"], "kmeans_wssse": wssse,
             "rf_rmse": rf and rf["rmse"], "rf_r2": rf and rf["r2"], "strongest": best["feature"], "strongest_r": best["r"]}
    _save_wide_report(df.sparkSession, found, seconds, clusters, trees, test_pct, out_dir)
    return df.sparkSession.createDataFrame(
        [tuple(found.values())], "numrows bigint, numcols int, numericcols int, cleanrows bigint, lr_rmse double, lr_r2 double, "
        "kmeans_wssse double, rf_rmse double, rf_r2 double, strongest string, strongest_r double")


def _save_wide_report(spark, found: dict, seconds: dict, clusters: int, trees: int, test_pct: int, out_dir: str) -> None:
    r = analysis._r
    fits = {"linearregression": {"rmse": r(found["lr_rmse"], 2), "r2": r(found["lr_r2"], 4)},
            "kmeans": {"wssse": r(found["kmeans_wssse"], 2), "clusters": clusters},
            "randomforest": {"rmse": r(found["rf_rmse"], 2), "r2": r(found["rf_r2"], 4), "trees": trees}}
    cores, total = spark.sparkContext.defaultParallelism, sum(seconds.values())
    analysis.save_report(spark, {
        "dataset": {"filename": "cover_layout", "rows": found["numrows"], "columns": LAYOUT_COLUMNS},
        "options": {"clusters": clusters, "trees": trees, "testsplit": test_pct},
        "statistics": {c: found[c] for c in ("numrows", "numcols", "numericcols", "cleanrows")},
        "mlresults": {name: {**fit, "time": round(seconds[name], 2)} for name, fit in fits.items()}
        | {"correlation": {"strongest": found["strongest"], "value": r(found["strongest_r"], 4)}},
        "benchmark": [{"cores": cores, "time": round(total, 2), "speedup": 1.0 if cores == 1 else None,
                       "efficiency": 100.0 if cores == 1 else None}]}, out_dir)


def wide_survey_analysis(spark: SparkSession, data_dir: str, clusters: int = analysis.DEFAULT_CLUSTERS,
                         trees: int = analysis.DEFAULT_TREES, test_pct: int = analysis.DEFAULT_TEST_PCT) -> DataFrame:
    analysis.validate_options(clusters, trees, test_pct)
    return analyse_wide(cover_plots(spark, data_dir), clusters, trees, test_pct, run_folder(spark, "wide_survey_analysis"))


# ---- back-test by year -------------------------------------------------------------------


def backtest_years(df: DataFrame, trees: int, seed: int = 42) -> DataFrame:
    """Per survey year, both regressors trained on all earlier years and tested on that one.

    The linear fits come from running sums. For the forests each plot is copied once per later year. A row's part in
    a tree follows from its plot id, so plots of later years change nothing.
    """
    year = F.year(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("surveyed_at") / 86_400).cast("int")))
    columns = [*MEASUREMENTS, TARGET]
    rows = plots.dedupe_plots(df.select("plot_id", year.alias("year"), *columns)).dropna(subset=columns).select(
        "year", F.col("plot_id").alias("rid"), prepare.feature_array(MEASUREMENTS).alias("features"), F.col(TARGET).cast("double").alias("label"))
    rows = materialise(rows, "backtest")
    coefs = materialise(grouped.ols_fit_before(rows, "year", len(MEASUREMENTS)), "backtest-linear")
    lr = regression.regression_metrics(
        grouped.ols_predict(rows.join(coefs.select("year"), "year", "left_semi"), coefs.drop("n"), "year", len(MEASUREMENTS)), ("year",))
    later = coefs.select(F.col("year").alias("test_year"))
    train = rows.join(later, rows["year"] < later["test_year"]).select(F.col("test_year").alias("year"), "rid", "features", "label")
    forest = grouped_forest.forest_fit(train, "year", coefs.select("year", F.lit(trees).alias("trees")), seed)
    rf = regression.regression_metrics(grouped_forest.forest_predict(rows.join(coefs.select("year"), "year", "left_semi"), "year", forest), ("year",))
    tested = rows.groupBy("year").agg(F.count("*").alias("test_rows"))
    return (coefs.select("year", F.col("n").alias("train_rows")).join(tested, "year")
            .join(lr.withColumnsRenamed({"rmse": "lr_rmse", "r2": "lr_r2"}), "year")
            .join(rf.withColumnsRenamed({"rmse": "rf_rmse", "r2": "rf_r2"}), "year"))


def survey_yearly_backtest(spark: SparkSession, data_dir: str, trees: int = analysis.DEFAULT_TREES) -> DataFrame:
    return backtest_years(cover_plots(spark, data_dir), trees)


# ---- scoring plots without a label ---------------------------------------------------------


def score_unlabelled(df: DataFrame, out_dir: str, trees: int, seed: int = 42) -> DataFrame:
    """Predict the target of rows that lack it, with a forest that is saved to ``out_dir``/model and loaded again.

    One row per plot. Plots that lack a feature are set aside in ``out_dir``/incomplete.
    """
    roles = prepare.select_roles(df)
    features = [f for f in df.schema.fields if f.name in roles.features]
    lacks = F.lit(False)
    for field in features:
        lacks = lacks | missing(field)
    open_plots = plots.dedupe_plots(df.where(F.col(roles.target).isNull()))
    open_plots.where(lacks).write.mode("overwrite").parquet(f"{out_dir}/incomplete")
    open_plots = open_plots.where(~lacks).select("plot_id", *[f.name for f in features if f.name != "plot_id"])
    train = materialise(analysis._spread(prepare.drop_incomplete(df).select(*roles.features, roles.target)), "labelled")
    if train.isEmpty():
        return open_plots.select("plot_id", F.lit(None).cast("double").alias("prediction"))
    pipelines.fit_models(train, roles, trees=trees, seed=seed).write().overwrite().save(f"{out_dir}/model")
    return pipelines.score(pipelines.load(f"{out_dir}/model"), open_plots).select("plot_id", F.col("forest").alias("prediction"))


def score_unlabelled_plots(spark: SparkSession, data_dir: str, trees: int = analysis.DEFAULT_TREES) -> DataFrame:
    return score_unlabelled(cover_plots(spark, data_dir), run_folder(spark, "score_unlabelled_plots"), trees)


# ---- lasting split ---------------------------------------------------------------------------


def plot_lasting_split(spark: SparkSession, data_dir: str, test_pct: int = analysis.DEFAULT_TEST_PCT, seed: int = 42) -> DataFrame:
    """Every plot with the side that it keeps in all later splits."""
    ids = cover_plots(spark, data_dir).select("plot_id").distinct()
    return prepare.train_test_split(ids.withColumn("bucket", prepare.lasting_bucket("plot_id", seed)), test_pct, seed, key="plot_id")
