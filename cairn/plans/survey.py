"""Jobs over the survey table ``cover_plots``, each a function of (spark, data_dir).

The table is the service's usual input: the last numeric column (``cover_type``)
is the target and the other numeric columns, ids included, are the features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.columns import finite_or_null
from cairn.operators import clustering, correlation, grouped_kmeans, plots, prepare, profile, regression
from cairn.plans import analysis, grouped_runs
from cairn.session import run_folder
from cairn.sources import incremental
from cairn.sources.tables import cover_plots, soil_types

SURVEY = "cover_plots"
CLUSTERS = analysis.DEFAULT_CLUSTERS
TREES = analysis.DEFAULT_TREES
TEST_PCT = analysis.DEFAULT_TEST_PCT
SEED = 42


def _roles(df: DataFrame) -> prepare.Roles:
    return prepare.select_roles(df)


# ---- profile -----------------------------------------------------------------

def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_shape(cover_plots(spark, data_dir))


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_types(spark, cover_plots(spark, data_dir))


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.select_numeric(cover_plots(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview(cover_plots(spark, data_dir), 5, order_by="plot_id")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile(cover_plots(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_summary(cover_plots(spark, data_dir))


def numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_quantiles(cover_plots(spark, data_dir))


# ---- preparation ---------------------------------------------------------------

def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.drop_incomplete(cover_plots(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.cleaning_audit(cover_plots(spark, data_dir))


def select_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cover_plots(spark, data_dir)
    return prepare.roles_table(df, _roles(df))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cover_plots(spark, data_dir)
    return prepare.assemble_features(prepare.drop_incomplete(df), _roles(df), keep=("plot_id",))


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cover_plots(spark, data_dir)
    return prepare.cluster_features(prepare.drop_incomplete(df), _roles(df), keep=("plot_id",))


def train_test_split(spark: SparkSession, data_dir: str, test_pct: int = TEST_PCT) -> DataFrame:
    clean = prepare.drop_incomplete(cover_plots(spark, data_dir)).select("plot_id")
    return prepare.train_test_split(clean, test_pct, SEED)


def split_sizes(spark: SparkSession, data_dir: str, test_pct: int = TEST_PCT) -> DataFrame:
    return prepare.split_sizes(train_test_split(spark, data_dir, test_pct))


# ---- correlation ---------------------------------------------------------------

def _correlations(spark, data_dir, max_features=10):
    df = cover_plots(spark, data_dir)
    return correlation.target_correlations(prepare.drop_incomplete(df), _roles(df), max_features)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _correlations(spark, data_dir)


def correlation_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.correlation_strength(_correlations(spark, data_dir))


def strongest_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.strongest_predictor(_correlations(spark, data_dir))


def target_correlations_uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.correlation_strength(_correlations(spark, data_dir, None))


# ---- linear model --------------------------------------------------------------

def _prepared(spark, data_dir, test_pct=TEST_PCT):
    return analysis.prepared(cover_plots(spark, data_dir), test_pct, SEED)


def linear_fit(spark: SparkSession, data_dir: str, test_pct: int = TEST_PCT) -> DataFrame:
    p = _prepared(spark, data_dir, test_pct)
    coefs = analysis.fit_linear(p)
    return regression.coefficient_table(spark, coefs, p.roles)


def linear_predict(spark: SparkSession, data_dir: str, test_pct: int = TEST_PCT) -> DataFrame:
    p = _prepared(spark, data_dir, test_pct)
    coefs = analysis.fit_linear(p)
    return regression.linear_predict(coefs, p.test).select("plot_id", "label", "prediction")


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview(linear_predict(spark, data_dir), 5, order_by="plot_id")


# ---- forest ----------------------------------------------------------------------

def forest_fit(spark: SparkSession, data_dir: str, trees: int = TREES) -> DataFrame:
    p = _prepared(spark, data_dir)
    return regression.forest_trees(spark, analysis.fit_forest(p, trees, SEED))


def forest_predict(spark: SparkSession, data_dir: str, trees: int = TREES) -> DataFrame:
    p = _prepared(spark, data_dir)
    model = analysis.fit_forest(p, trees, SEED)
    return regression.forest_predict(model, p.test).select("plot_id", "label", "prediction")


def feature_importances(spark: SparkSession, data_dir: str, trees: int = TREES) -> DataFrame:
    p = _prepared(spark, data_dir)
    return regression.feature_importances(spark, analysis.fit_forest(p, trees, SEED), p.roles)


def regression_metrics(spark: SparkSession, data_dir: str, trees: int = TREES) -> DataFrame:
    p = _prepared(spark, data_dir)
    coefs = analysis.fit_linear(p)
    forest = analysis.fit_forest(p, trees, SEED)
    lin = regression.regression_metrics(regression.linear_predict(coefs, p.test))
    rf = regression.regression_metrics(regression.forest_predict(forest, p.test))
    return lin.select(F.lit("linear").alias("model"), "rmse", "r2").unionByName(
        rf.select(F.lit("forest").alias("model"), "rmse", "r2"))


def forest_tree_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error for 10, 20, ..., 100 trees on one shared split."""
    p = _prepared(spark, data_dir)
    rows = []
    for trees in range(10, 101, 10):
        model = analysis.fit_forest(p, trees, SEED)
        m = regression.regression_metrics(regression.forest_predict(model, p.test)).first()
        rows.append((trees, m["rmse"], m["r2"]))
    return spark.createDataFrame(rows, "trees int, rmse double, r2 double")


# ---- k-means ---------------------------------------------------------------------

def _centres(spark, data_dir, k=CLUSTERS):
    p = analysis.prepared(cover_plots(spark, data_dir), None, SEED)
    return p, analysis.fit_kmeans(p, k, SEED)


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = CLUSTERS) -> DataFrame:
    _, centres = _centres(spark, data_dir, k)
    return clustering.centres_table(spark, centres)


def kmeans_cost(spark: SparkSession, data_dir: str, k: int = CLUSTERS) -> DataFrame:
    p, centres = _centres(spark, data_dir, k)
    cost = clustering.kmeans_cost(p.rows, centres) if centres else \
        spark.createDataFrame([(None,)], "wssse double")
    return cost.select(F.lit(k).cast("int").alias("k"), "wssse")


def kmeans_assign(spark: SparkSession, data_dir: str, k: int = CLUSTERS) -> DataFrame:
    p, centres = _centres(spark, data_dir, k)
    return clustering.kmeans_assign(p.rows, centres, keep=("plot_id",))


def cluster_sizes(spark: SparkSession, data_dir: str, k: int = CLUSTERS) -> DataFrame:
    return clustering.cluster_sizes(kmeans_assign(spark, data_dir, k))


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of k-means for k = 2 ... 10, each measured from its own centres."""
    p = analysis.prepared(cover_plots(spark, data_dir), None, SEED)
    out = None
    for k in range(2, 11):
        centres = analysis.fit_kmeans(p, k, SEED)
        part = clustering.kmeans_cost(p.rows, centres).select(
            F.lit(k).cast("int").alias("k"), "wssse")
        out = part if out is None else out.unionByName(part)
    return out


# ---- whole runs ------------------------------------------------------------------

def fit_all_models(spark: SparkSession, data_dir: str, clusters: int = CLUSTERS,
                   trees: int = TREES) -> DataFrame:
    return analysis.fit_all(cover_plots(spark, data_dir), clusters, trees, SEED)


# ---- per-block and per-plot profiles --------------------------------------------

def block_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return plots.block_null_profile(cover_plots(spark, data_dir))


def block_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return plots.block_correlations(cover_plots(spark, data_dir))


def hot_block_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return plots.hot_block_profile(cover_plots(spark, data_dir))


def late_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return plots.late_load_audit(cover_plots(spark, data_dir))


def approx_distinct_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return plots.approx_distinct_blocks(cover_plots(spark, data_dir))


def cover_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return plots.cover_type_distribution(cover_plots(spark, data_dir))


def plot_soil_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return plots.plot_soil_summary(cover_plots(spark, data_dir), soil_types(spark, data_dir))


def dedupe_to_table(df: DataFrame, path: str) -> DataFrame:
    """Write one row per plot (all columns) to ``path`` and return the stored table."""
    plots.dedupe_plots(df).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def plot_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "plot_dedupe")
    stored = dedupe_to_table(cover_plots(spark, data_dir), f"{out}/plots")
    return stored.select("plot_id", "block_code", "cover_type", "elevation", "canopy_density",
                         "surveyed_at", "loaded_at")


def plot_incremental_load(spark: SparkSession, data_dir: str, batches: int = 6, state_dir: str | None = None) -> DataFrame:
    """Load the plots in batches; with the ``state_dir`` of an earlier call, go on after its last batch."""
    out = state_dir or run_folder(spark, "plot_incremental_load")
    table = incremental.load_by_time(cover_plots(spark, data_dir), f"{out}/plots",
                                     key="plot_id", time_col="loaded_at", batches=batches)
    return table.select("plot_id", "block_code", "cover_type", "surveyed_at", "loaded_at")


def block_analysis_runs(spark: SparkSession, data_dir: str, clusters: int = CLUSTERS,
                        trees: int = TREES, test_pct: int = TEST_PCT) -> DataFrame:
    """Split, linear, k-means and forest fits run separately for every block."""
    analysis.validate_options(clusters, trees, test_pct)
    df = cover_plots(spark, data_dir)
    roles = _roles(df)
    clean = plots.with_block(prepare.drop_incomplete(df))
    rows = prepare.assemble_features(clean, roles, keep=("block",))
    prepared = grouped_runs.prepare_groups(rows, "block", test_pct, SEED)
    options = prepared.select("block").distinct().select(
        "block", F.lit(clusters).alias("clusters"), F.lit(trees).alias("trees"))
    res = grouped_runs.fit_groups(prepared, "block", len(roles.features), options, SEED)
    return res.select("block", "clean_rows", "lr_rmse", "lr_r2", "kmeans_wssse", "rf_rmse",
                      "rf_r2")


def survey_analysis_run(spark: SparkSession, data_dir: str, clusters: int = CLUSTERS,
                        trees: int = TREES, test_pct: int = TEST_PCT) -> DataFrame:
    """The whole analysis of the survey table, saved as one report document.

    Options are checked before the table is read. The report (five sections)
    is written as one JSON document and its timings as a headed CSV.
    """
    analysis.validate_options(clusters, trees, test_pct)
    report = analysis.run_analysis(cover_plots(spark, data_dir), SURVEY, clusters, trees,
                                   test_pct, seed=SEED)
    analysis.save_report(spark, report, run_folder(spark, "survey_analysis_run"))
    return spark.createDataFrame([analysis.report_row(report)], analysis.report_row_schema())


def block_kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of k-means for k = 2 ... 10 in every block, all fitted together."""
    df = cover_plots(spark, data_dir)
    clean = plots.with_block(prepare.drop_incomplete(df))
    points = prepare.cluster_features(clean, _roles(df), keep=("block",))
    ks = points.select("block").distinct().withColumn("ks", F.array(*[F.lit(k) for k in range(2, 11)]))
    return grouped_kmeans.kmeans_fit(points, "block", ks).select("block", "k", finite_or_null(F.col("wssse")).alias("wssse"))


def survey_benchmark_sweep(spark: SparkSession, data_dir: str, clusters: int = CLUSTERS,
                           trees: int = TREES) -> DataFrame:
    return analysis.benchmark_sweep(cover_plots(spark, data_dir), clusters, trees)
