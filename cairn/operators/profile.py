"""Profiling: shape, types, missing values and numeric summaries of a table.

Each statistic over many columns is one aggregate over one scan: the per-column
results are built as an array of structs inside the aggregate's projection and
exploded with ``inline``, so a wide table is still read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.columns import (
    FLOATING,
    is_numeric_type,
    missing,
    numeric_fields,
    qcol,
    sql_type_name,
)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: exact row count and the number of top-level columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def column_types(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Name, SQL type and numeric flag of each column, from the schema alone."""
    rows = [
        (i + 1, f.name, sql_type_name(f.dataType), is_numeric_type(f.dataType))
        for i, f in enumerate(df.schema.fields)
    ]
    schema = "ordinal int, column_name string, data_type string, is_numeric boolean"
    return spark.createDataFrame(rows, schema)


def select_numeric(df: DataFrame, invert: bool = False) -> DataFrame:
    """The numeric columns (or, inverted, the others) in table order."""
    keep = [f.name for f in df.schema.fields if is_numeric_type(f.dataType) != invert]
    return df.select(*[qcol(c) for c in keep])


def preview(df: DataFrame, n: int = 5, order_by: str | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when one is given (top-k)."""
    if order_by is not None:
        df = df.orderBy(qcol(order_by).asc_nulls_last())
    return df.limit(n)


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: NULL (or NaN in a floating column) count and its share in percent."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.count_if(missing(f)).alias(f"__m{i}") for i, f in enumerate(fields)]
    counts = df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"__m{i}").alias("null_count"),
            F.try_divide(F.col(f"__m{i}") * F.lit(100.0), F.col("__n")).alias("null_pct"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(entries))


def numeric_summary(df: DataFrame, skip_nan: bool = False) -> DataFrame:
    """min, max, mean and sample stddev of every numeric column, as doubles.

    NULLs are skipped. NaN propagates (it ranks above every number) unless
    ``skip_nan`` is set, when it is treated as missing.
    """
    fields = numeric_fields(df)
    aggs = []
    for i, f in enumerate(fields):
        x = qcol(f.name).cast("double")
        if skip_nan and isinstance(f.dataType, FLOATING):
            x = F.when(~F.isnan(x), x)
        aggs += [
            F.min(x).alias(f"__min{i}"),
            F.max(x).alias(f"__max{i}"),
            F.avg(x).alias(f"__avg{i}"),
            F.stddev_samp(x).alias(f"__sd{i}"),
        ]
    if not aggs:
        return df.sparkSession.createDataFrame(
            [], "column_name string, min double, max double, mean double, stddev double"
        )
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"__min{i}").alias("min"),
            F.col(f"__max{i}").alias("max"),
            F.col(f"__avg{i}").alias("mean"),
            F.col(f"__sd{i}").alias("stddev"),
        )
        for i, f in enumerate(fields)
    ])
    return df.agg(*aggs).select(F.inline(entries))


def numeric_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of every numeric column (NULL and NaN left out).

    ``percentile_approx`` keeps a mergeable sketch per column, so the work is one
    distributed aggregate; ``accuracy`` bounds the rank error at 1/accuracy.
    """
    fields = numeric_fields(df)
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    aggs = []
    for i, f in enumerate(fields):
        x = qcol(f.name).cast("double")
        x = F.when(~F.isnan(x), x)
        aggs += [
            F.count(x).alias(f"__n{i}"),
            F.percentile_approx(x, probs, accuracy).alias(f"__q{i}"),
        ]
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"__n{i}").alias("n"),
            F.col(f"__q{i}")[0].alias("q1"),
            F.col(f"__q{i}")[1].alias("median"),
            F.col(f"__q{i}")[2].alias("q3"),
        )
        for i, f in enumerate(fields)
    ])
    return df.agg(*aggs).select(F.inline(entries))


SURVEY_TABLE_SHAPE_SQL = """
SELECT count(*) AS n_rows, CAST(19 AS INTEGER) AS n_columns FROM cover_plots
"""

SURVEY_NULL_PROFILE_SQL = """
WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE plot_id IS NULL) AS plot_id,
    count(*) FILTER (WHERE block_code IS NULL) AS block_code,
    count(*) FILTER (WHERE wilderness_area IS NULL) AS wilderness_area,
    count(*) FILTER (WHERE elevation IS NULL) AS elevation,
    count(*) FILTER (WHERE aspect IS NULL) AS aspect,
    count(*) FILTER (WHERE slope IS NULL) AS slope,
    count(*) FILTER (WHERE horiz_dist_hydrology IS NULL) AS horiz_dist_hydrology,
    count(*) FILTER (WHERE vert_dist_hydrology IS NULL) AS vert_dist_hydrology,
    count(*) FILTER (WHERE horiz_dist_roadways IS NULL) AS horiz_dist_roadways,
    count(*) FILTER (WHERE hillshade_9am IS NULL) AS hillshade_9am,
    count(*) FILTER (WHERE hillshade_noon IS NULL) AS hillshade_noon,
    count(*) FILTER (WHERE hillshade_3pm IS NULL) AS hillshade_3pm,
    count(*) FILTER (WHERE horiz_dist_fire_points IS NULL) AS horiz_dist_fire_points,
    count(*) FILTER (WHERE soil_code IS NULL) AS soil_code,
    count(*) FILTER (WHERE canopy_density IS NULL OR isnan(canopy_density)) AS canopy_density,
    count(*) FILTER (WHERE notes IS NULL) AS notes,
    count(*) FILTER (WHERE surveyed_at IS NULL) AS surveyed_at,
    count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at,
    count(*) FILTER (WHERE cover_type IS NULL) AS cover_type
  FROM cover_plots
)
SELECT column_name, null_count,
       CASE WHEN n = 0 THEN NULL ELSE 100.0 * null_count / n END AS null_pct
FROM (UNPIVOT c ON COLUMNS(* EXCLUDE (n)) INTO NAME column_name VALUE null_count)
"""
