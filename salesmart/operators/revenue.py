"""Revenue reports over the sales rollup and the fact.

Every report aggregates before anything else, so a hot key (a large company,
the freight part, a big customer) is combined map-side and only one partial
row per task and key crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart import config
from salesmart.functions import amounts as A
from salesmart.functions.calendar import month_start


def _by(rollup: DataFrame, *keys: str) -> DataFrame:
    """SUM(line_revenue) per key combination, largest first with NULL first."""
    return (rollup.groupBy(*keys).agg(A.total("line_revenue").alias("total_revenue"))
                  .orderBy(F.desc_nulls_first("total_revenue"), *[F.asc_nulls_last(k) for k in keys]))


def revenue_by_entity(rollup: DataFrame) -> DataFrame:
    return _by(rollup, "entity")


def revenue_by_region(rollup: DataFrame) -> DataFrame:
    return _by(rollup, "region")


def revenue_by_company(rollup: DataFrame) -> DataFrame:
    return _by(rollup, "company")


def revenue_by_salesrep(rollup: DataFrame) -> DataFrame:
    return _by(rollup, "salesrep_name", "salesrepcode", "company")


def hierarchy_drilldown(rollup: DataFrame) -> DataFrame:
    """Revenue per company, per region within entity, per entity and in total.

    One ROLLUP aggregation; the grouping id tells a rolled-up level from a
    NULL data value.
    """
    agg = rollup.rollup("entity", "region", "company").agg(
        A.total("line_revenue").alias("total_revenue"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "company").when(F.col("_gid") == 1, "region")
              .when(F.col("_gid") == 3, "entity").otherwise("total"))
    return agg.select("entity", "region", "company", level.alias("level"), "total_revenue")


def latest_category(item: DataFrame) -> DataFrame:
    """One category per (company, partnum): latest load wins, ties to the greatest text."""
    return item.groupBy("company", "partnum").agg(
        F.max_by(F.col("product_category"),
                 F.struct(F.col("etl_insert_date"), F.col("product_category"))).alias("category"),
    )


def _with_category(per_part: DataFrame, item: DataFrame) -> DataFrame:
    """Rows of parts with their category: 'UNMAPPED' if it is NULL, 'UNKNOWN' without a product row."""
    known = latest_category(item).select(
        "company", "partnum", F.coalesce("category", F.lit(config.UNMAPPED)).alias("category"))
    return per_part.join(known, ["company", "partnum"], "left").withColumn(
        "category", F.coalesce("category", F.lit("UNKNOWN")))


def revenue_by_category(fact: DataFrame, item: DataFrame) -> DataFrame:
    """Lines and revenue per company and product category.

    Lines are summed per part before the join, so the freight part, on a
    large share of all lines, meets the product table as one row.
    """
    per_part = fact.groupBy("company", "partnum").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_revenue").alias("revenue"))
    return _with_category(per_part, item).groupBy("company", "category").agg(
        F.sum("lines").alias("line_count"), A.total("revenue").alias("total_revenue"))


def category_month_mix(fact: DataFrame, item: DataFrame) -> DataFrame:
    """Revenue of each product category per company and month, and its share of that month.

    Returns can make a share negative or greater than 1. A month whose
    revenue is 0 or NULL has no shares; lines without a date form a month of their own.
    """
    per_part = fact.groupBy("company", month_start("orderdate").alias("revenue_month"), "partnum").agg(
        F.sum("line_revenue").alias("revenue"))
    mix = _with_category(per_part, item).groupBy("company", "revenue_month", "category").agg(
        A.total("revenue").alias("total_revenue"))
    month = F.sum("total_revenue").over(Window.partitionBy("company", "revenue_month"))
    return mix.withColumn("revenue_share", F.try_divide(F.col("total_revenue").cast("double"), month.cast("double")))


def customer_lifetime_revenue(fact: DataFrame) -> DataFrame:
    """First and last order month, orders and revenue of every customer number that orders carry.

    Summing per order first reuses the fact's partitioning and leaves one row per order to count.
    """
    orders = fact.groupBy("company", "ordernum", "custnum").agg(
        F.min(month_start("orderdate")).alias("first"), F.max(month_start("orderdate")).alias("last"),
        F.sum("line_revenue").alias("revenue"))
    return orders.groupBy("company", "custnum").agg(
        F.min("first").alias("first_order_month"), F.max("last").alias("last_order_month"),
        F.count(F.lit(1)).alias("order_count"), A.total("revenue").alias("total_revenue"))


def rep_customer_coverage(fact: DataFrame, reps: DataFrame) -> DataFrame:
    """Customers, orders and revenue per company and rep code, from the fact and the rep dimension.

    Reps without sales have no customers, no orders and NULL revenue. They join the count as rows
    without an order, so no join is needed.
    """
    orders = fact.groupBy("company", "ordernum", "custnum", "salesrepcode").agg(F.sum("line_revenue").alias("revenue"))
    idle = reps.where("company <> ''").select("company", "salesrepcode").distinct()
    return orders.unionByName(idle, allowMissingColumns=True).groupBy("company", "salesrepcode").agg(
        F.countDistinct("custnum").alias("customers"), F.countDistinct("ordernum").alias("orders"),
        A.total("revenue").alias("total_revenue"))


def _top(per_key: DataFrame, key: str, n: int) -> DataFrame:
    w = Window.partitionBy("company").orderBy(F.desc_nulls_last("total_revenue"), F.asc(key))
    ranked = per_key.withColumn("revenue_rank", F.row_number().over(w))
    return ranked.where(F.col("revenue_rank") <= n)


def top_products_by_revenue(fact: DataFrame, n: int = 10) -> DataFrame:
    """The n best-selling parts of each company; ties by part number.

    The rank filter lets Spark cut each partition to its local top n before
    the shuffle on company, so no task ever holds all parts of a company.
    """
    per_part = fact.groupBy("company", "partnum").agg(A.total("line_revenue").alias("total_revenue"))
    return _top(per_part, "partnum", n).select("company", "partnum", "total_revenue", "revenue_rank")


def top_customers_by_revenue(fact: DataFrame, n: int = 10) -> DataFrame:
    """The n largest customers (header custnum) of each company, with their order counts."""
    per_cust = fact.groupBy("company", "custnum").agg(
        A.total("line_revenue").alias("total_revenue"),
        F.countDistinct("ordernum").alias("order_count"))
    return _top(per_cust, "custnum", n).select(
        "company", "custnum", "total_revenue", "order_count", "revenue_rank")


def monthly_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy("company", month_start("orderdate").alias("month")).agg(
        A.total("line_revenue").alias("total_revenue"))


def monthly_revenue_trend(fact: DataFrame) -> DataFrame:
    """Monthly revenue with the previous calendar month and the same month a year before.

    Missing months are not filled, so the comparison months are looked up by
    date rather than by position.
    """
    m = monthly_revenue(fact)
    prev = m.select("company", F.add_months("month", 1).alias("month"),
                    F.col("total_revenue").alias("prev_month_revenue"))
    year = m.select("company", F.add_months("month", 12).alias("month"),
                    F.col("total_revenue").alias("prior_year_revenue"))
    return (m.join(prev, ["company", "month"], "left").join(year, ["company", "month"], "left")
             .select("company", "month", "total_revenue", "prev_month_revenue", "prior_year_revenue"))


def revenue_ytd_running(fact: DataFrame) -> DataFrame:
    """Monthly revenue and its running sum within each calendar year."""
    m = monthly_revenue(fact)
    w = (Window.partitionBy("company", F.year("month")).orderBy("month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ytd = F.when(F.col("month").isNotNull(), F.sum("total_revenue").over(w)).otherwise(F.col("total_revenue"))
    return m.select("company", "month", "total_revenue", ytd.cast(config.TOTAL).alias("ytd_revenue"))


def order_size_bands(fact: DataFrame) -> DataFrame:
    """Orders, lines and revenue per company by band of lines per order."""
    orders = fact.groupBy("company", "ordernum", "orderdate").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("line_revenue").alias("_rev"))
    n = F.col("_lines")
    band = (F.when(n == 1, "1").when(n <= 5, "2-5").when(n <= 20, "6-20").otherwise("21+"))
    return orders.groupBy("company", band.alias("band")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_lines").cast("bigint").alias("lines"),
        A.total("_rev").alias("total_revenue"))


def approx_line_revenue_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact line count with approximate median and 90th percentile per company.

    percentile_approx keeps a bounded sketch per group (rank error about
    1/accuracy), so a company with most of the lines still costs little memory.
    """
    rows = fact.where(F.col("line_revenue").isNotNull())
    q = F.percentile_approx("line_revenue", [0.5, 0.9], accuracy)
    return rows.groupBy("company").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "company", "lines",
        F.col("_q")[0].cast(config.REVENUE).alias("p50"),
        F.col("_q")[1].cast(config.REVENUE).alias("p90"))


def approx_distinct_customers_monthly(header: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct ordering customers per company and month.

    A DataSketches HLL sketch per group (lgConfigK=14, about 0.8% relative
    error) is merged map-side, so a hot company costs no more memory than a
    small one. Below about 1,500 customers the sketch still holds the hashed
    keys themselves, which makes small counts exact. The sketch passes over empty
    texts, so every number gets a character in front.
    """
    rows = header.where(F.col("orderdate").isNotNull() & F.col("custnum").isNotNull())
    return rows.groupBy("company", month_start("orderdate").alias("order_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "custnum"), lg_config_k)).cast("double").alias("approx_customers"))
