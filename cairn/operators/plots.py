"""Survey-specific profiles: per-block quality, late loads, soils and cover classes.

Survey rows are keyed by ``plot_id``; a plot loaded twice appears as two
identical rows. Blocks are compared after trimming and upper-casing their
code. One block may hold a large share of all rows, so every per-block result
here is a grouped aggregate (combined map-side before the shuffle) rather than
a window or a per-block collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.columns import is_finite, missing, normal_block
from cairn.operators import correlation, prepare

DAY_MICROS = 24 * 3600 * 1_000_000


def with_block(df: DataFrame) -> DataFrame:
    return df.withColumn("block", normal_block(F.col("block_code")))


def dedupe_plots(df: DataFrame) -> DataFrame:
    """One row per plot_id (its copies are identical)."""
    return df.dropDuplicates(["plot_id"])


def block_null_profile(df: DataFrame) -> DataFrame:
    fields = [f for f in df.schema.fields if f.name != "block_code"]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(missing(f)).alias(f"__m{i}") for i, f in enumerate(fields)]
    stats = with_block(df).groupBy("block").agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col("__rows").alias("rows"),
                 F.col(f"__m{i}").alias("null_count"))
        for i, f in enumerate(fields)])
    return stats.select("block", F.inline(entries))


def block_correlations(df: DataFrame, max_features: int = 10) -> DataFrame:
    roles = prepare.select_roles(df)
    clean = with_block(prepare.drop_incomplete(df))
    return correlation.target_correlations(clean, roles, max_features, group_cols=("block",))


def hot_block(df: DataFrame) -> DataFrame:
    """One row: the non-NULL block with the most rows, the smaller code on ties."""
    counts = with_block(df).where(F.col("block").isNotNull()).groupBy("block").agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.col("rows").desc(), F.col("block").asc()).limit(1)


def hot_block_profile(df: DataFrame) -> DataFrame:
    roles = prepare.select_roles(df)
    hot = hot_block(df)
    rows = with_block(df).join(hot.select("block"), "block", "left_semi")
    clean = prepare.drop_incomplete(rows.drop("block")).withColumn(
        "block", normal_block(F.col("block_code")))
    audit = rows.groupBy("block").agg(
        F.count_if(prepare.complete_predicate(rows.drop("block"))).alias("clean_rows"))
    best = correlation.strongest_predictor(
        correlation.target_correlations(clean, roles, 10, group_cols=("block",)),
        group_cols=("block",))
    return (hot.join(audit, "block", "left").join(best, "block", "left")
            .select("block", "rows", F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"),
                    F.coalesce("feature", F.lit("none")).alias("feature"),
                    F.coalesce("r", F.lit(0.0)).alias("r")))


def late_load_audit(df: DataFrame, days: int = 30) -> DataFrame:
    lag = F.unix_micros("loaded_at") - F.unix_micros("surveyed_at")
    return with_block(df).groupBy("block").agg(
        F.count_distinct("plot_id").alias("plots"),
        F.count_distinct(F.when(lag > days * DAY_MICROS, F.col("plot_id"))).alias("late"),
        F.max(lag / F.lit(float(DAY_MICROS))).alias("max_lag_days"),
    )


def approx_distinct_blocks(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct blocks per wilderness area."""
    return with_block(df).groupBy("wilderness_area").agg(
        F.approx_count_distinct("block", rsd).alias("blocks"))


def cover_type_distribution(df: DataFrame) -> DataFrame:
    per = df.groupBy("wilderness_area", "cover_type").agg(
        F.count_distinct("plot_id").alias("plots"))
    area = F.sum("plots").over(Window.partitionBy("wilderness_area"))
    return per.withColumn("share", F.col("plots") / area)


def plot_soil_summary(df: DataFrame, soils: DataFrame) -> DataFrame:
    """Per soil family: distinct plots, mean elevation and mean finite canopy density.

    The soil lookup is a fixed 40-row table, so it is broadcast.
    """
    plots = dedupe_plots(df.select("plot_id", "soil_code", "elevation", "canopy_density"))
    joined = plots.join(F.broadcast(soils.select("soil_code", "family")), "soil_code")
    canopy = F.col("canopy_density")
    return joined.groupBy("family").agg(
        F.count(F.lit(1)).alias("plots"),
        F.avg("elevation").alias("mean_elevation"),
        F.avg(F.when(is_finite(canopy), canopy)).alias("mean_canopy"))


_BLOCK = "upper(trim(block_code))"

LATE_LOAD_AUDIT_SQL = f"""
SELECT {_BLOCK} AS block, count(DISTINCT plot_id) AS plots,
  count(DISTINCT CASE WHEN epoch_us(loaded_at) - epoch_us(surveyed_at) > {30 * DAY_MICROS}
                      THEN plot_id END) AS late,
  max((epoch_us(loaded_at) - epoch_us(surveyed_at)) / {float(DAY_MICROS)}) AS max_lag_days
FROM cover_plots GROUP BY 1
"""

COVER_TYPE_DISTRIBUTION_SQL = """
SELECT wilderness_area, cover_type, plots,
       plots / sum(plots) OVER (PARTITION BY wilderness_area) AS share
FROM (SELECT wilderness_area, cover_type, count(DISTINCT plot_id) AS plots
      FROM cover_plots GROUP BY 1, 2)
"""

PLOT_SOIL_SUMMARY_SQL = """
SELECT s.family, count(*) AS plots, avg(p.elevation) AS mean_elevation,
       avg(CASE WHEN isfinite(p.canopy_density) THEN p.canopy_density END) AS mean_canopy
FROM (SELECT DISTINCT plot_id, soil_code, elevation, canopy_density FROM cover_plots) p
JOIN soil_types s ON p.soil_code = s.soil_code
GROUP BY s.family
"""

PLOT_DEDUPE_SQL = """
SELECT DISTINCT plot_id, block_code, cover_type, elevation, canopy_density, surveyed_at, loaded_at
FROM cover_plots
"""
