"""Monthly revenue per company, kept up to date as order lines and order headers stream in.

A line counts in the month of its order's header, and either may arrive first. So both are kept: lines as sums for each
order, headers as the order's month. A micro-batch pairs its lines with all headers so far, and its headers with all earlier lines.
Every pair of a line and a header is thus counted once, in the batch that completes it.

Everything a batch writes lies in a partition of its own number. A batch that is repeated after a stop overwrites
what it wrote before, and it reads earlier batches only, so it ends the same. The current figures are the sums
of all batches' increments, a table that stays small however many lines arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart import config
from salesmart.functions import amounts as A
from salesmart.functions.calendar import month_start
from salesmart.sources.staging import SCHEMAS

ORDER_SUMS, ORDER_MONTHS, INCREMENTS = "order_sums", "order_months", "increments"
_SCHEMAS = {
    ORDER_SUMS: f"company string, ordernum string, line_count bigint, total_revenue {config.TOTAL.simpleString()}, batch_id bigint",
    ORDER_MONTHS: "company string, ordernum string, revenue_month date, batch_id bigint",
    INCREMENTS: f"company string, revenue_month date, line_count bigint, total_revenue {config.TOTAL.simpleString()}, batch_id bigint",
}


def order_sums(lines: DataFrame) -> DataFrame:
    """Line count and revenue of each order."""
    revenue = A.line_revenue(A.price("price"), A.quantity("orderqty"))
    return lines.groupBy("company", "ordernum").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(revenue).cast(config.TOTAL).alias("total_revenue"))


def _monthly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("company", "revenue_month").agg(
        F.sum("line_count").cast("bigint").alias("line_count"), F.sum("total_revenue").cast(config.TOTAL).alias("total_revenue"))


def _stored(spark: SparkSession, state: str, name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{state}/{name}")


def _store(frame: DataFrame, state: str, name: str, batch_id: int) -> None:
    (frame.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{state}/{name}"))


def add_batch(spark: SparkSession, state: str, lines: DataFrame, headers: DataFrame, batch_id: int) -> None:
    """Count what a batch's lines and headers complete."""
    _store(order_sums(lines), state, ORDER_SUMS, batch_id)
    _store(headers.select("company", "ordernum", month_start("orderdate").alias("revenue_month")), state, ORDER_MONTHS, batch_id)
    new, earlier, so_far = (F.col("batch_id") == batch_id, F.col("batch_id") < batch_id, F.col("batch_id") <= batch_id)
    sums, months = _stored(spark, state, ORDER_SUMS), _stored(spark, state, ORDER_MONTHS)
    order = ["company", "ordernum"]
    pairs = (sums.where(new).drop("batch_id").join(months.where(so_far).drop("batch_id"), order)
             .unionByName(sums.where(earlier).drop("batch_id").join(months.where(new).drop("batch_id"), order)))
    _store(_monthly(pairs), state, INCREMENTS, batch_id)


def current_totals(spark: SparkSession, state: str) -> DataFrame:
    """Line count and revenue of each company and month over everything that has arrived."""
    return _monthly(_stored(spark, state, INCREMENTS))


def start(spark: SparkSession, lines: str, headers: str, state: str, available_now: bool = True,
          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from folders (or patterns) of order-line and order-header Parquet files.

    `state` is a folder of the stream's own: it holds the stream's progress and all that it has counted.
    """
    arriving = None
    for kind, path in ((config.LINE, lines), (config.HEADER, headers)):
        reader = spark.readStream.schema(SCHEMAS[kind])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        rows = reader.parquet(path).withColumn("kind", F.lit(kind))
        arriving = rows if arriving is None else arriving.unionByName(rows, allowMissingColumns=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch.sparkSession, state, batch.where(F.col("kind") == config.LINE), batch.where(F.col("kind") == config.HEADER), batch_id)

    writer = arriving.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{state}/progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
