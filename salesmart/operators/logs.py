"""Load-history summaries and the rows a load run appends to its logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_history_summary(job_logs: DataFrame) -> DataFrame:
    """Runs, rows and mean duration per job and outcome ('unfinished' for a NULL status)."""
    outcome = F.coalesce(F.col("status"), F.lit("unfinished"))
    seconds = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1_000_000.0)
    return job_logs.groupBy("job_name", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("record_count").cast("bigint").alias("records"),
        F.avg(seconds).alias("avg_seconds"),
        F.max("start_time").alias("last_start"),
    )


def error_log_summary(error_logs: DataFrame) -> DataFrame:
    """Failures, distinct files and first and last failure per target table."""
    return error_logs.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("file_name").alias("distinct_files"),
        F.min("timestamp").alias("first_failure"),
        F.max("timestamp").alias("last_failure"),
    )
