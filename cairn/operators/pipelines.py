"""Models of a table as one Spark ML pipeline, to be saved, loaded and applied to new rows."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from cairn.functions.columns import quote
from cairn.operators import regression
from cairn.operators.prepare import Roles


def fit_models(rows: DataFrame, roles: Roles, trees: int | None = None, clusters: int | None = None,
               linear: bool = False, seed: int = 42) -> PipelineModel:
    """Fit the models that are asked for on complete ``rows``; the pipeline reads the columns of ``roles`` by name.

    Each adds its own column: ``forest`` and ``linear`` the predicted target, ``cluster`` the nearest
    centre by the first two features. Infinite values count as the largest finite ones.
    """
    largest = f"{regression.MAX_DOUBLE!r}D"
    inputs = [f"__x{i}" for i in range(len(roles.features))]
    bounded = ", ".join(f"greatest(-{largest}, least({largest}, double({quote(c)}))) AS {x}" for c, x in zip(roles.features, inputs))
    stages = [SQLTransformer(statement=f"SELECT *, {bounded} FROM __THIS__"), VectorAssembler(inputCols=inputs, outputCol="__features")]
    if linear:
        stages.append(LinearRegression(featuresCol="__features", labelCol=roles.target, predictionCol="linear", solver="normal", maxIter=1000))
    if clusters:
        stages.append(VectorAssembler(inputCols=inputs[:2], outputCol="__point"))
        stages.append(KMeans(featuresCol="__point", predictionCol="cluster", k=clusters, seed=seed, maxIter=10_000, tol=1e-9))
    if trees:
        stages.append(regression.forest_estimator(trees, seed).setParams(
            featuresCol="__features", labelCol=roles.target, predictionCol="forest"))
    return Pipeline(stages=stages).fit(rows)


def load(path: str) -> PipelineModel:
    """A pipeline that was saved with ``model.write().save(path)``."""
    return PipelineModel.load(path)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the columns that the models of a pipeline add."""
    found = model.transform(rows)
    return found.select(*rows.columns, *[c for c in ("linear", "cluster", "forest") if c in found.columns])
