"""Stored warehouse builds: hierarchy snapshot, dimensions, fact and validation tables.

Each build writes Parquet under a Warehouse root and replaces the previous
version. Reports then read the stored fact, which is the one hand-made
optimisation of the warehouse: the five-table join runs once per build.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import config
from salesmart.functions.calendar import month_label
from salesmart.operators import hierarchy as HI
from salesmart.operators import part_margin
from salesmart.operators import repair as RP
from salesmart.operators import star as S
from salesmart.operators import validation as V
from salesmart.plans.buckets import BucketedTable, buckets_for
from salesmart.plans.storage import Warehouse
from salesmart.sources.staging import Staging

ENTITY_HIERARCHY = "entity_hierarchy"
DIM_CUSTOMER = "dim_customer"
DIM_CUSTOMER_HISTORY = "dim_customer_history"
DIM_PRODUCT = "dim_product"
DIM_SALESREP = "dim_salesrep"
DIM_DATE = "dim_date"
FACT = "fct_sales_transaction"
VALIDATION = "validation_table"
VALIDATION_DIFF = "validation_diff"
FACT_BY_MONTH = "fct_sales_transaction_by_month"
FACT_COSTED = "fct_sales_transaction_costed"


def store_entity_hierarchy(wh: Warehouse, staging: Staging) -> tuple[DataFrame, int]:
    """Write the hierarchy snapshot, replacing the previous one; return it as read back."""
    n = wh.publish(HI.company_hierarchy(staging), ENTITY_HIERARCHY)
    return wh.read(ENTITY_HIERARCHY), n


def store_fact(wh: Warehouse, staging: Staging) -> int:
    return wh.publish(S.fct_sales_transaction(staging), FACT)


def store_costed_fact(wh: Warehouse, staging: Staging) -> DataFrame:
    """Store the fact, and beside it the fact with each line's share of its order's cost; returns the latter."""
    store_fact(wh, staging)
    wh.publish(part_margin.with_cost_share(wh.read(FACT)), FACT_COSTED)
    return wh.read(FACT_COSTED)


def register_views(spark: SparkSession, wh: Warehouse, staging: Staging,
                   company_order: Sequence[str] = config.DEFAULT_COMPANY_ORDER) -> None:
    """Register company_hierarchy, sales_rollup, the fact and validation_view for SQL users.

    Views over the fact are re-registered after every fact build, so they
    always read the current files.
    """
    HI.company_hierarchy(staging).createOrReplaceTempView("company_hierarchy")
    S.sales_rollup(staging).createOrReplaceTempView("sales_rollup")
    fact = wh.read(FACT)
    fact.createOrReplaceTempView(FACT)
    V.validation_view(fact, company_order).createOrReplaceTempView("validation_view")


def build_star_schema(spark: SparkSession, wh: Warehouse, staging: Staging) -> DataFrame:
    """Build and store the snapshot, the three dimensions and the fact; one row per table.

    Dimensions take entity and region from the company text, which gives the
    same rows as a join to the stored snapshot (every staging company is in
    it) without a join on a handful of skewed company values.
    """
    _, n_h = store_entity_hierarchy(wh, staging)
    counts = [
        (ENTITY_HIERARCHY, n_h),
        (DIM_CUSTOMER, wh.publish(S.dim_customer(staging.customer), DIM_CUSTOMER)),
        (DIM_PRODUCT, wh.publish(S.dim_product(staging.item), DIM_PRODUCT)),
        (DIM_SALESREP, wh.publish(S.dim_salesrep(staging.salesrep), DIM_SALESREP)),
        (FACT, store_fact(wh, staging)),
    ]
    register_views(spark, wh, staging)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def validation_refresh(spark: SparkSession, wh: Warehouse, staging: Staging, reported: DataFrame,
                       company_order: Sequence[str] = config.DEFAULT_COMPANY_ORDER,
                       tolerance: Decimal | float = 0) -> DataFrame:
    """Fact, then the stored monthly validation table and its comparison with finance figures."""
    store_fact(wh, staging)
    return store_validation(wh, reported, company_order, tolerance)


def store_validation(wh: Warehouse, reported: DataFrame, company_order: Sequence[str] = config.DEFAULT_COMPANY_ORDER,
                     tolerance: Decimal | float = 0) -> DataFrame:
    """Store the monthly margins of the stored fact and their comparison with finance figures; returns the margins in order."""
    wh.publish(V.gm_order_capped(V.order_caps(wh.read(FACT))), VALIDATION)
    table = wh.read(VALIDATION)
    wh.publish(V.validation_diff(table, reported, tolerance), VALIDATION_DIFF)
    return table.orderBy(V.company_rank(company_order), F.asc_nulls_last("revenue_month"),
                         F.asc_nulls_last("company"))


def publish_fact_partitioned(wh: Warehouse, fact: DataFrame, name: str = FACT_BY_MONTH) -> DataFrame:
    """Write the fact laid out by company and 'yyyy-MM' order month; report rows per partition.

    Monthly reports filtering on company or month then read only the
    matching folders. Rows are range-clustered by the partition columns, so
    each task writes few files; the order number as a trailing range key
    lets a company-month that holds a large share of all rows spread over
    several tasks instead of one.
    """
    laid = fact.withColumn("revenue_month", month_label("orderdate"))
    laid = laid.repartitionByRange("company", "revenue_month", "ordernum")
    wh.publish(laid, name, partition_by=("company", "revenue_month"))
    # With its schema given, a company such as 007 stays text.
    back = wh.spark.read.schema(laid.schema).parquet(wh.current(name))
    return back.groupBy("company", "revenue_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("line_revenue").cast(config.TOTAL).alias("revenue"))


def merge_stored(wh: Warehouse, batch: DataFrame, name: str, keys: Sequence[str], latest: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge delivered rows into a stored table; `latest` keeps the row that wins for each key.

    Only the buckets that hold keys of the batch are read and written again. A batch may come again, or late: the table
    ends the same. A run that stops leaves the table as it was.
    """
    table = BucketedTable.current(wh, name, keys)
    if table is None:
        table = BucketedTable(name, tuple(keys), {}, buckets_for(batch.count())).replace(wh, latest(batch), set())
    else:
        hit = {r.bucket for r in batch.dropna(subset=list(keys)).select(table.bucket().alias("bucket")).distinct().collect()}
        if hit:
            table = table.replace(wh, latest(table.read(wh, batch.schema, hit).unionByName(batch)), hit)
    return table.read(wh, batch.schema)


def repair_stored_fact(wh: Warehouse, name: str = FACT) -> DataFrame:
    """Repair zero-revenue lines of a stored fact and publish it as the fact's new version."""
    wh.publish(RP.repair_line_revenue(wh.read(name)), name)
    return wh.read(name)
