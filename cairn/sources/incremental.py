"""Batch loading by arrival time into a table keyed by one column.

Rows are taken in order of a time column, in consecutive time ranges. Each
range is one batch, written as its own Parquet folder and then committed with
the highest time it covers. On a restart the loader reads the last committed
mark and continues after it, so a stop never loses or doubles a batch. The
keyed table is the merge of the committed batches: per key, the row of the
latest batch replaces earlier ones (merge on read, one shuffle on the key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.sources.store import BatchLog


def time_bounds(df: DataFrame, time_col: str, batches: int) -> list:
    """Upper bounds of ``batches`` equal time ranges covering the data (model-sized)."""
    lo, hi = df.agg(F.min(time_col), F.max(time_col)).first()
    if lo is None:
        return []
    step = (hi - lo) / batches
    return [lo + step * (i + 1) for i in range(batches - 1)] + [hi]


def _iso(t) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%S.%f")


def load_batches(source: DataFrame, table_dir: str, time_col: str, bounds: list,
                 stop_after: int | None = None) -> BatchLog:
    """Load each time range after the last committed mark as one batch.

    ``stop_after`` ends the run after that many new batches, as a stop would.
    """
    spark = source.sparkSession
    log = BatchLog(spark, table_dir)
    done = log.committed()
    next_batch = done[-1][0] + 1 if done else 0
    last = done[-1][1] if done else None
    covered = done[-1][2] if done else None
    mark = F.to_timestamp(F.lit(last)) if last else None
    loaded = 0
    for bound in bounds:
        if covered and _iso(bound) <= covered:
            continue
        if stop_after is not None and loaded >= stop_after:
            break
        t = F.col(time_col)
        rows = source.where(t <= F.lit(bound))
        if mark is not None:
            rows = rows.where(t > mark)
        log.write(next_batch, rows, mark=last, mark_col=time_col, bound=_iso(bound))
        last = log.committed()[-1][1]
        mark = F.to_timestamp(F.lit(last)) if last else None
        next_batch += 1
        loaded += 1
    return log


def merged(log: BatchLog, key: str, time_col: str) -> DataFrame | None:
    """Per key, the row from the latest committed batch (latest time within it)."""
    rows = log.read()
    if rows is None:
        return None
    cols = [c for c in rows.columns if c != "batch"]
    best = F.max_by(F.struct(*cols), F.struct("batch", time_col))
    return rows.groupBy(key).agg(best.alias("__r")).select("__r.*")


def load_by_time(source: DataFrame, table_dir: str, key: str, time_col: str,
                 batches: int = 6, stop_after: int | None = None) -> DataFrame:
    """Load ``source`` in ``batches`` time-ordered batches and return the keyed table."""
    bounds = time_bounds(source, time_col, batches)
    log = load_batches(source, table_dir, time_col, bounds, stop_after)
    table = merged(log, key, time_col)
    if table is None:
        return source.limit(0)
    return table
