"""Regression on a whole table: least squares and random forest with Spark MLlib.

Inputs are prepared rows with a ``features`` array<double> and a ``label``
(see :func:`cairn.operators.prepare.assemble_features`). The models are fitted
by MLlib's distributed solvers; scoring of the linear model is a plain SQL
expression over the returned coefficients so it stays in whole-stage codegen.
"""

from __future__ import annotations

import math
import sys

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.columns import finite_or_null, is_finite
from cairn.operators.prepare import Roles

VEC = "__vec"


def with_vectors(df: DataFrame, col: str = "features") -> DataFrame:
    return df.withColumn(VEC, array_to_vector(F.col(col)))


def non_finite_row(col: str = "features", label: str | None = "label") -> F.Column:
    """True when a feature value (or the label) is NaN or infinite."""
    bad = F.exists(col, lambda x: ~is_finite(x))
    return bad | ~is_finite(F.col(label)) if label else bad


def bounded_features(col: str = "features") -> F.Column:
    """Features with ±infinity replaced by the largest finite doubles.

    The order of the values is unchanged, so every threshold split of a tree
    separates the same rows; MLlib's trees refuse infinite inputs.
    """
    inf = float("inf")
    return F.transform(col, lambda x: F.when(x == F.lit(inf), F.lit(MAX_DOUBLE))
                       .when(x == F.lit(-inf), F.lit(-MAX_DOUBLE)).otherwise(x))


MAX_DOUBLE = sys.float_info.max


def _finite(v):
    return None if v is None or not math.isfinite(v) else float(v)


def linear_fit(train: DataFrame, max_iter: int = 1000):
    """Ordinary least squares with an intercept and no penalty.

    Returns ``[intercept, b1, ..., bp]`` in original units (non-finite as None).
    The normal-equation solver aggregates X'X in one distributed pass. Where a
    feature is a sum of others it iterates on that matrix, without reading the
    rows again, until the error stops falling. Tables of more than 4096 features,
    for which X'X grows too large, are fitted by passes over the rows instead.
    """
    width = train.agg(F.max(F.size("features")).alias("p"),
                      F.max(F.when(non_finite_row(), 1).otherwise(0)).alias("bad")).first()
    if width["bad"]:
        # An infinite value leaves no finite least-squares solution.
        return [None] * ((width["p"] or 0) + 1)
    lr = LinearRegression(
        featuresCol=VEC, labelCol="label", maxIter=max_iter, regParam=0.0,
        elasticNetParam=0.0, fitIntercept=True, standardization=True, solver="auto",
    )
    model = lr.fit(with_vectors(train))
    if model.summary.totalIterations >= max_iter:
        raise RuntimeError(f"least squares did not converge in {max_iter} steps")
    return [_finite(model.intercept)] + [_finite(v) for v in model.coefficients.toArray()]


def coefficient_table(spark: SparkSession, coefs, roles: Roles) -> DataFrame:
    """One row per term: 'intercept' (ordinal 0), then each feature by ordinal."""
    names = ["intercept"] + list(roles.features)
    vals = coefs if coefs is not None else [None] * len(names)
    rows = [(i, n, v) for i, (n, v) in enumerate(zip(names, vals))]
    return spark.createDataFrame(rows, "ordinal int, term string, coefficient double")


def linear_predict(coefs, df: DataFrame) -> DataFrame:
    """Adds ``prediction`` = intercept + Σ coefficient × feature (NULL if not finite)."""
    if coefs is None or any(c is None for c in coefs):
        return df.withColumn("prediction", F.lit(None).cast("double"))
    pred = F.lit(coefs[0])
    for i, b in enumerate(coefs[1:]):
        pred = pred + F.lit(b) * F.col("features")[i]
    return df.withColumn("prediction", finite_or_null(pred))


def regression_metrics(scored: DataFrame, group_cols=()) -> DataFrame:
    """Test RMSE and R² in one aggregate: √(SSE/n) and 1 − SSE/SST.

    Both NULL for an empty side, R² NULL for a constant label, any non-finite
    value NULL. A NULL prediction makes the metrics of its group NULL.
    """
    err = F.col("label") - F.col("prediction")
    grouped = scored.groupBy(*group_cols) if group_cols else scored
    stats = grouped.agg(
        F.count(F.lit(1)).alias("__n"),
        F.count("prediction").alias("__np"),
        F.sum(err * err).alias("__sse"),
        F.var_pop("label").alias("__var"),
    )
    sse = F.when(F.col("__np") == F.col("__n"), F.col("__sse"))
    rmse = F.sqrt(F.try_divide(sse, F.col("__n")))
    r2 = F.lit(1.0) - F.try_divide(sse, F.col("__var") * F.col("__n"))
    return stats.select(
        *[F.col(g) for g in group_cols],
        F.when((F.col("__n") > 0) & is_finite(rmse), rmse).alias("rmse"),
        F.when((F.col("__n") > 0) & (F.col("__var") > 0) & is_finite(r2), r2).alias("r2"),
    )


def forest_estimator(trees: int, seed: int = 42, max_depth: int = 5) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol=VEC, labelCol="label", numTrees=trees, maxDepth=max_depth, maxBins=32,
        impurity="variance", bootstrap=True, subsamplingRate=1.0,
        featureSubsetStrategy="auto", seed=seed,
    )


def forest_fit(train: DataFrame, trees: int, seed: int = 42, max_depth: int = 5):
    """Random-forest regression: bootstrap samples, variance splits, depth ≤ max_depth."""
    return forest_estimator(trees, seed, max_depth).fit(train.withColumn(VEC, array_to_vector(bounded_features())))


def forest_trees(spark: SparkSession, model) -> DataFrame:
    """One row per tree: its number, depth below the root and node count."""
    rows = [(i, t.depth, t.numNodes) for i, t in enumerate(model.trees)]
    return spark.createDataFrame(rows, "tree int, depth int, num_nodes int")


def forest_predict(model, df: DataFrame) -> DataFrame:
    """Adds ``prediction``: the mean of the trees' predictions."""
    out = model.transform(df.withColumn(VEC, array_to_vector(bounded_features()))).drop(VEC)
    return out.withColumn("prediction", finite_or_null(F.col("prediction")))


def feature_importances(spark: SparkSession, model, roles: Roles) -> DataFrame:
    """Normalised impurity importance of each feature, in feature order."""
    imp = model.featureImportances.toArray()
    rows = [(i + 1, c, float(imp[i]) if i < len(imp) else 0.0) for i, c in enumerate(roles.features)]
    return spark.createDataFrame(rows, "ordinal int, feature string, importance double")
