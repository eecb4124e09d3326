"""Incremental folder loads: each newly delivered file is loaded exactly once.

Delivered files (one Parquet file of raw lines per delivered file, as the
landing table holds them) are read as a file stream. The stream checkpoint
records which files were taken in which micro-batch; every micro-batch runs
the folder load on its whole files. Outcomes and log rows are written to a
partition of their batch id, so a batch replayed after a stop rewrites the
same rows instead of adding them again, and staging tables are replaced
whole, which is idempotent too.

The outcomes are also the register of taken table names. A file whose table
name belongs to a file of an earlier batch fails, and the earlier file's success is
withdrawn, so that the outcomes are those of one load of all files. The earlier file's table
stays, as a failed load keeps the table it finds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart import config
from salesmart.plans.ingest import ERROR_LOG_SCHEMA, JOB_LOG_SCHEMA, LoadRun
from salesmart.plans.storage import Warehouse
from salesmart.sources.staging import SCHEMAS

OUTCOMES = "load_outcomes"


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def start(spark: SparkSession, wh: Warehouse, landing_folder: str, checkpoint: str,
          job_name: str = config.DEFAULT_JOB_NAME, max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(SCHEMAS[config.LANDING_LINE])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(landing_folder)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        run = LoadRun(spark, wh, job_name=job_name)
        earlier = wh.read(OUTCOMES).where(F.col("batch_id") < batch_id) if wh.exists(OUTCOMES) else None
        outcomes, job_rows, err_rows = run.load(batch, earlier)
        _write_partition(outcomes, wh.path(OUTCOMES), batch_id)
        _write_partition(spark.createDataFrame(job_rows, JOB_LOG_SCHEMA), wh.path(config.JOB_LOGS), batch_id)
        _write_partition(spark.createDataFrame(err_rows, ERROR_LOG_SCHEMA), wh.path(config.ERROR_LOGS), batch_id)

    writer = raw.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def outcomes(wh: Warehouse) -> DataFrame:
    """Per-file outcomes of every batch loaded so far; files that share a table name have all failed."""
    found = wh.read(OUTCOMES)
    files = F.size(F.collect_set("file_name").over(Window.partitionBy("table_name")))
    clash = files > 1
    return found.select(
        "file_name", "table_name", F.when(clash, "Failed").otherwise(F.col("status")).alias("status"),
        F.when(clash, F.lit(0)).otherwise(F.col("record_count")).cast("bigint").alias("record_count"),
        (clash | F.col("has_error")).alias("has_error"))
