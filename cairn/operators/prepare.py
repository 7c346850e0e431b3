"""Preparation: cleaning, model roles, feature packing and the train/test split."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.columns import FLOATING, complete_predicate, numeric_fields, qcol


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column and no NaN in a floating column.

    Infinities, empty strings and any spelling of text are values and stay.
    Equivalent to ``na.drop('any')`` plus the NaN rule, but safe for any column name.
    """
    return df.where(complete_predicate(df))


def cleaning_audit(df: DataFrame) -> DataFrame:
    """One row: all rows, complete rows and the difference, in one scan."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(complete_predicate(df)).alias("clean_rows"),
    ).select("n_rows", "clean_rows", (F.col("n_rows") - F.col("clean_rows")).alias("removed_rows"))


@dataclass(frozen=True)
class Roles:
    """Which numeric columns a model reads: one target and its features, in order."""

    target: str
    features: tuple[str, ...] = field(default_factory=tuple)

    @property
    def cluster_features(self) -> tuple[str, ...]:
        """The first two features (or the only one): what k-means clusters."""
        return self.features[:2]


def select_roles(df: DataFrame, target: str | None = None, features=None) -> Roles:
    """Last numeric column is the target, the other numeric columns are features.

    ``target`` overrides the target when it names a numeric column; ``features``
    keeps its known numeric names. Raises ``ValueError`` with fewer than two
    numeric columns.
    """
    numeric = [f.name for f in numeric_fields(df)]
    if len(numeric) < 2:
        raise ValueError("need at least two numeric columns to fit models")
    tgt = target if target in numeric else numeric[-1]
    if features is not None:
        feats = [c for c in features if c is not None and c in numeric and c != tgt]
        seen = set()
        feats = [c for c in feats if not (c in seen or seen.add(c))]
    else:
        feats = [c for c in numeric if c != tgt]
    if not feats:
        raise ValueError("no numeric feature column left for the model")
    return Roles(tgt, tuple(feats))


def roles_table(df: DataFrame, roles: Roles) -> DataFrame:
    """One row per numeric column: its place among numeric columns and its role."""
    numeric = [f.name for f in numeric_fields(df)]
    rows = [
        (i + 1, c, "target" if c == roles.target else "feature")
        for i, c in enumerate(numeric)
        if c == roles.target or c in roles.features
    ]
    return df.sparkSession.createDataFrame(rows, "ordinal int, column_name string, role string")


def feature_array(columns) -> F.Column:
    """The listed columns packed into one ``array<double>``, in order."""
    return F.array(*[qcol(c).cast("double") for c in columns])


def assemble_features(df: DataFrame, roles: Roles, keep=(), out: str = "features") -> DataFrame:
    """``keep`` columns, the packed features and the target as ``label``.

    Rows with a NULL or NaN feature are skipped (none remain after cleaning);
    infinities are kept. Values are unscaled.
    """
    fields = {f.name: f for f in df.schema.fields}
    ok = F.lit(True)
    for c in roles.features:
        ok = ok & qcol(c).isNotNull()
        if isinstance(fields[c].dataType, FLOATING):
            ok = ok & ~F.isnan(qcol(c))
    return df.where(ok).select(
        *[qcol(k) for k in keep],
        feature_array(roles.features).alias(out),
        qcol(roles.target).cast("double").alias("label"),
    )


def cluster_features(df: DataFrame, roles: Roles, keep=(), out: str = "point") -> DataFrame:
    """``keep`` columns and the k-means point: the first two features as doubles."""
    sub = Roles(roles.target, roles.cluster_features)
    return assemble_features(df, sub, keep=keep, out=out).drop("label")


def lasting_bucket(key: str, seed: int = 42) -> F.Column:
    """A number from 0 to 99 that follows from the seed and the key alone: an MD5 digest of ``seed:key``."""
    digits = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), qcol(key).cast("string"))), 1, 8)
    return (F.conv(digits, 16, 10).cast("bigint") % 100).cast("int")


def train_test_split(df: DataFrame, test_pct: float, seed: int = 42, key: str | None = None) -> DataFrame:
    """Tag each row 'train' or 'test'; about ``test_pct`` percent are 'test'.

    By default the draw is ``rand(seed)`` per row, made once in a projection, so both sides
    come from a single pass. Callers that read the two sides separately should
    materialise the tagged rows first (see :func:`cairn.plans.analysis.prepared`).
    With ``key`` a row's side depends on that column alone: it stays the same
    however the table is stored, and a larger share only moves rows to 'test'.
    """
    if not 0 < test_pct < 100:
        raise ValueError("test_pct must lie strictly between 0 and 100")
    test = F.rand(seed) < F.lit(test_pct / 100.0) if key is None else lasting_bucket(key, seed) >= 100 - test_pct
    return df.withColumn("side", F.when(test, "test").otherwise("train"))


def split_sizes(tagged: DataFrame) -> DataFrame:
    """Row count of each side; a side with no rows still appears with 0."""
    return tagged.agg(
        F.count_if(F.col("side") == "train").alias("train"),
        F.count_if(F.col("side") == "test").alias("test"),
    ).select(F.inline(F.array(
        F.struct(F.lit("train").alias("side"), F.col("train").alias("n_rows")),
        F.struct(F.lit("test").alias("side"), F.col("test").alias("n_rows")),
    )))


SURVEY_CLEANING_AUDIT_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE plot_id IS NOT NULL AND block_code IS NOT NULL
         AND wilderness_area IS NOT NULL AND elevation IS NOT NULL AND aspect IS NOT NULL
         AND slope IS NOT NULL AND horiz_dist_hydrology IS NOT NULL
         AND vert_dist_hydrology IS NOT NULL AND horiz_dist_roadways IS NOT NULL
         AND hillshade_9am IS NOT NULL AND hillshade_noon IS NOT NULL
         AND hillshade_3pm IS NOT NULL AND horiz_dist_fire_points IS NOT NULL
         AND soil_code IS NOT NULL AND canopy_density IS NOT NULL
         AND NOT isnan(canopy_density) AND notes IS NOT NULL AND surveyed_at IS NOT NULL
         AND loaded_at IS NOT NULL AND cover_type IS NOT NULL) AS clean_rows,
       count(*) - clean_rows AS removed_rows
FROM cover_plots
"""
