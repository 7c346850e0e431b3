"""Structured Streaming jobs over the service's tables read as streams.

Each job reads a table as a file stream, keeps its state and progress in a
checkpoint folder under the session's state root, and writes its result to a
table. The runners use ``trigger(availableNow=True)``: every file present is
processed in one or more micro-batches and the query stops; running it again
with the same checkpoint resumes after the last committed batch, so nothing is
counted twice after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.columns import normal_block, normal_workload, utc_date
from cairn.operators import reports as rep
from cairn.operators import timing
from cairn.sources.store import BatchLog


def table_stream(spark: SparkSession, path: str, max_bytes: int = 1 << 30) -> DataFrame:
    """A Parquet table read as a stream, with its schema taken from the files.

    ``path`` is a folder of Parquet files, or one ``<folder>/<name>.parquet``
    file among others, which is then picked out of its folder by name. A batch
    takes waiting files up to ``max_bytes``: every batch visits all of the state,
    so their number must follow the size of the table, not its number of files.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isFile():
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(spark: SparkSession, writer, checkpoint: str) -> None:
    """Run a stream over all that waits.

    A new stream deals its state over twice as many partitions as there are cores, or fewer if the session asks for
    fewer: each writes files of its own in every batch, however little it holds. A resumed one keeps its number.
    """
    setting = "spark.sql.shuffle.partitions"
    asked = spark.conf.get(setting)
    spark.conf.set(setting, min(int(asked), 2 * spark.sparkContext.defaultParallelism))
    try:
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(setting, asked)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ---- timing lines --------------------------------------------------------------------


def scaling_stream(lines: DataFrame) -> DataFrame:
    """Running (workload, cores) sums over a stream of timing lines.

    ``dropDuplicates`` on timing_id keeps the ids seen so far in the state
    store, so a copy arriving in a later batch, or after a restart, is dropped.
    """
    s = F.col("seconds")
    clean = (lines.select("timing_id", "workload", "cores", "seconds")
             .dropDuplicates(["timing_id"])
             .withColumn("workload", normal_workload(F.col("workload")))
             .where(F.col("cores").isNotNull() & timing.usable_seconds(s)))
    return clean.groupBy("workload", "cores").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("seconds").alias("total"))


def scaling_from_sums(sums: DataFrame) -> DataFrame:
    time = F.col("total") / F.col("runs")
    per = sums.select("workload", F.col("cores").cast("int").alias("cores"), "runs",
                      time.alias("time"))
    base = F.max(F.when(F.col("cores") == 1, F.col("time"))).over(Window.partitionBy("workload"))
    speedup = F.try_divide(base, F.col("time"))
    return per.select("workload", "cores", "runs", "time", speedup.alias("speedup"),
                      F.try_divide(speedup * 100.0, F.col("cores")).alias("efficiency"))


def run_timing_stream(spark: SparkSession, source_path: str, out_dir: str) -> DataFrame:
    sums = scaling_stream(table_stream(spark, source_path))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/sums")

    _run(spark, sums.writeStream.outputMode("complete").foreachBatch(publish), f"{out_dir}/checkpoint")
    return scaling_from_sums(spark.read.parquet(f"{out_dir}/sums"))


# ---- reports ---------------------------------------------------------------------------


def run_report_stream(spark: SparkSession, source_path: str, out_dir: str) -> DataFrame:
    """Upsert each micro-batch of reports into the current-report table.

    Unreadable reports of a batch go to ``quarantine/batch=<id>``; the current
    table is versioned by batch id, so a replayed batch rewrites its own version.
    """
    current = BatchLog(spark, f"{out_dir}/current")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        parsed = rep.parse_reports(batch)
        rep.unreadable(parsed).select("report_id", "request_id", "written_at", "path", "body",
                                      F.col("status").alias("reason")) \
            .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        done = [c for c in current.committed() if c[0] < batch_id]
        stored = spark.read.parquet(f"{current.data_path}/batch={done[-1][0]}") if done else None
        current.write(batch_id, rep.merge_current(stored, rep.flatten(parsed)))

    _run(spark, table_stream(spark, source_path).writeStream.foreachBatch(upsert),
         f"{out_dir}/checkpoint")
    done = current.committed()
    if not done:
        return rep.current_reports(rep.flatten(rep.parse_reports(spark.read.parquet(source_path)
                                                                 .limit(0))))
    return spark.read.parquet(f"{current.data_path}/batch={done[-1][0]}").select(
        *rep.CURRENT_COLUMNS)


# ---- survey rows -------------------------------------------------------------------------


def daily_counts_stream(rows: DataFrame) -> DataFrame:
    """Distinct plots per (block, UTC survey day), in whatever order the files arrive.

    The ids seen so far stay in the state store, without a watermark: a late
    plot is counted and a late copy dropped. On large tables set Spark's RocksDB
    state store, which keeps them on disk.
    """
    return (rows.select(normal_block(F.col("block_code")).alias("block"),
                        utc_date(F.col("surveyed_at")).alias("day"), "plot_id")
            .dropDuplicates(["plot_id"])
            .groupBy("block", "day").agg(F.count(F.lit(1)).alias("plots")))


def run_daily_counts_stream(spark: SparkSession, source_path: str, out_dir: str) -> DataFrame:
    counts = daily_counts_stream(table_stream(spark, source_path))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/counts")

    _run(spark, counts.writeStream.outputMode("complete").foreachBatch(publish), f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/counts")


# ---- uploads -----------------------------------------------------------------------------


def run_upload_stream(spark: SparkSession, source_path: str, out_dir: str) -> DataFrame:
    """Parse each micro-batch of uploads once: rows, status and quarantine per batch."""
    from cairn.plans.uploads import ingest_uploads

    def ingest(batch: DataFrame, batch_id: int) -> None:
        ingest_uploads(batch, f"{out_dir}/batches/b{batch_id:08d}")

    _run(spark, table_stream(spark, source_path).writeStream.foreachBatch(ingest),
         f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/batches/*/status")
