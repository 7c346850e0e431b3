"""K-means on a whole table with Spark MLlib, and SQL scoring of its centres.

Centres are model-sized (k ≤ 10 points), so assignment and cost are SQL
expressions over literal centres: one codegen'd pass, no join and no UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.columns import is_finite

VEC = "__vec"


def kmeans_fit(points: DataFrame, k: int, seed: int = 42, point_col: str = "point",
               max_iter: int = 10_000, tol: float = 1e-9) -> list[list[float]]:
    """Euclidean k-means (k-means|| start) on unscaled points; returns the centres.

    Iterates until the centres stop moving so each centre is the mean of its
    points. Centres come back in lexicographic order, which fixes the cluster
    numbers whatever the partitioning. Fewer than ``k`` centres come back when
    there are fewer distinct points.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    if points.where(F.exists(point_col, lambda x: ~is_finite(x))).limit(1).count():
        # A point at infinity leaves no finite centres, so there is no fit.
        return []
    km = KMeans(featuresCol=VEC, k=k, seed=seed, maxIter=max_iter, tol=tol,
                initMode="k-means||", initSteps=2, distanceMeasure="euclidean")
    model = km.fit(points.select(array_to_vector(F.col(point_col)).alias(VEC)))
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means did not converge in {max_iter} steps")
    centres = sorted({tuple(float(v) for v in c) for c in model.clusterCenters()})
    return [list(c) for c in centres]


def centres_table(spark: SparkSession, centres) -> DataFrame:
    dim = len(centres[0]) if centres else 2
    rows = [(i, c[0], c[1] if dim > 1 else None) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, "cluster int, center_1 double, center_2 double")


def _sqdist(point: Column, centre) -> Column:
    terms = [(point[i] - F.lit(v)) * (point[i] - F.lit(v)) for i, v in enumerate(centre)]
    return reduce(lambda a, b: a + b, terms)


def nearest(point: Column, centres) -> tuple[Column, Column]:
    """(cluster, squared distance) of the nearest centre; ties go to the lower number.

    With no centres (no finite fit) both are NULL.
    """
    if not centres:
        return F.lit(None).cast("int"), F.lit(None).cast("double")
    dists = [_sqdist(point, c) for c in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    cluster = None
    for i in reversed(range(len(dists))):
        cluster = F.when(dists[i] == best, F.lit(i)) if cluster is None else \
            F.when(dists[i] == best, F.lit(i)).otherwise(cluster)
    return cluster, best


def kmeans_assign(points: DataFrame, centres, point_col: str = "point", keep=()) -> DataFrame:
    cluster, _ = nearest(F.col(point_col), centres)
    return points.select(*[F.col(c) for c in keep], cluster.cast("int").alias("cluster"))


def kmeans_cost(points: DataFrame, centres, point_col: str = "point") -> DataFrame:
    """Sum over all points of the squared distance to the nearest centre."""
    _, d = nearest(F.col(point_col), centres)
    return points.agg(F.sum(d).alias("wssse"))


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_rows")).orderBy("cluster")
