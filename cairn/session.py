"""Where jobs keep their state.

Jobs that write tables, quarantine rows or keep streaming progress put their
files under the folder named by ``spark.checkpoint.dir``. On a cluster that is
a shared folder every executor can reach. Only a local session without the
setting gets a fresh temporary folder, so tests can run anywhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def state_root(spark: SparkSession) -> str:
    """The folder for checkpoints and written tables of this session."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running cairn jobs")
        root = tempfile.mkdtemp(prefix="cairn-state-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, keeping any folder already set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(state_root(spark))


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the state root."""
    return f"{state_root(spark)}/cairn/{job}/{uuid.uuid4().hex}"


def materialise(df, job: str = "stage"):
    """Write ``df`` as Parquet under the state root and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the rows
    once and gives the optimiser the table's real size, so later joins with
    a small result can be broadcast.
    """
    spark = df.sparkSession
    path = f"{state_root(spark)}/cairn/stages/{job}-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
