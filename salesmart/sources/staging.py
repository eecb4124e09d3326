"""Staging tables: all-text business columns plus the etl_insert_date stamp."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesmart import config


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _text_table(*cols: str) -> str:
    return ", ".join(f"{c} string" for c in cols) + ", etl_insert_date timestamp"


# Known layouts of the delivered tables. Reading with a declared schema skips
# a footer-inference job per table and fixes the column order.
SCHEMAS = {
    config.LINE: _text_table("company", "ordernum", "orderline", "partnum", "price", "orderqty"),
    config.HEADER: _text_table("company", "ordernum", "custnum", "orderdate", "cogs"),
    config.CUSTOMER: _text_table("company", "custnum", "custid", "name", "salesrepcode"),
    config.SALESREP: _text_table("company", "salesrepcode", "name"),
    config.ITEM: _text_table("company", "partnum", "product_category"),
    config.LANDING_LINE: "file_name string, line_no bigint, raw_text string",
    config.REPORTED_MARGIN: ("company string, revenue_month string, total_revenue decimal(24,8), "
                             "gm_percentage decimal(32,3)"),
    config.JOB_LOGS: ("job_name string, status string, record_count bigint, start_time timestamp, "
                      "end_time timestamp"),
    config.ERROR_LOGS: "table_name string, file_name string, error_message string, timestamp timestamp",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table stored as `<folder>/<name>.parquet`, with its declared schema if known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Staging:
    """The five staging tables the star schema is built from."""

    line: DataFrame
    header: DataFrame
    customer: DataFrame
    salesrep: DataFrame
    item: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            config.LINE: self.line,
            config.HEADER: self.header,
            config.CUSTOMER: self.customer,
            config.SALESREP: self.salesrep,
            config.ITEM: self.item,
        }


def read_staging(spark: SparkSession, folder: str) -> Staging:
    return Staging(
        line=read_table(spark, folder, config.LINE),
        header=read_table(spark, folder, config.HEADER),
        customer=read_table(spark, folder, config.CUSTOMER),
        salesrep=read_table(spark, folder, config.SALESREP),
        item=read_table(spark, folder, config.ITEM),
    )
