"""Star schema: sales rollup, order-line fact and the three dimensions.

Plan shape, chosen for large inputs:

* The rep table is small and fixed per deployment, so it is broadcast
  (behind a size check) onto customers; the rep code is heavily repeated and
  must never be a shuffle key.
* Customers are joined to order headers at order grain, which is several
  times smaller than line grain. Adaptive execution splits the partition of a
  customer that places a large share of all orders.
* Lines are joined to the enriched orders on (company, ordernum) in one
  shuffle; the fact comes out hash-partitioned on that key, which order-level
  aggregates downstream reuse without another exchange.
* The hierarchy is computed inline from the company text (see
  attach_hierarchy), so no join on the handful of company values is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import config
from salesmart.functions import amounts as A
from salesmart.functions.calendar import order_date
from salesmart.functions.hierarchy import is_known_company
from salesmart.operators.hierarchy import attach_hierarchy
from salesmart.operators.joins import bounded_broadcast
from salesmart.sources.staging import Staging

FACT_COLUMNS = (
    "ordernum", "orderline", "partnum", "orderdate", "custnum", "salesrepcode", "company",
    "entity", "region", "price", "orderqty", "line_revenue", "cogs",
)
ROLLUP_COLUMNS = (
    "entity", "region", "company", "custnum", "salesrepcode", "salesrep_name", "ordernum",
    "orderline", "partnum", "price", "orderqty", "line_revenue",
)


def priced_lines(line: DataFrame) -> DataFrame:
    """Rows with text price and orderqty parsed to decimals, plus their exact product."""
    return line.withColumn("price", A.price("price")).withColumn(
        "orderqty", A.quantity("orderqty")).withColumn("line_revenue", A.line_revenue("price", "orderqty"))


def _customers_with_reps(staging: Staging, max_broadcast_rows: int) -> DataFrame:
    """Customers left-joined to rep rows of the same company and code.

    A customer whose key matches k rep rows appears k times, as in the
    warehouse's join; one with no match keeps a NULL rep name.
    """
    reps = staging.salesrep.select(
        "company", "salesrepcode", F.col("name").alias("salesrep_name"))
    reps = bounded_broadcast(reps, max_broadcast_rows)
    cust = staging.customer.select("company", "custnum", "salesrepcode")
    return cust.join(reps, ["company", "salesrepcode"], "left")


def sales_rollup(staging: Staging, hierarchy: DataFrame | None = None,
                 max_broadcast_rows: int = config.MAX_BROADCAST_ROWS) -> DataFrame:
    """Line-level revenue with customer, rep and hierarchy attached.

    Inner joins to header, customer and hierarchy drop lines of unknown
    orders, customers and companies; the rep join is optional and a NULL
    rep code stays NULL. Repeated keys multiply rows.
    """
    cust = _customers_with_reps(staging, max_broadcast_rows)
    orders = staging.header.select("company", "ordernum", "custnum").join(
        cust, ["company", "custnum"], "inner")
    lines = staging.line.select("company", "ordernum", "orderline", "partnum", "price", "orderqty")
    if hierarchy is None:
        lines = lines.where(is_known_company("company"))
    rows = priced_lines(lines.join(orders, ["company", "ordernum"], "inner"))
    return attach_hierarchy(rows, hierarchy, "inner").select(*ROLLUP_COLUMNS)


def fct_sales_transaction(staging: Staging, hierarchy: DataFrame | None = None,
                          max_broadcast_rows: int = config.MAX_BROADCAST_ROWS) -> DataFrame:
    """Order-line fact: revenue, the header's date and the order cost on every line.

    The header is required; customer and rep are optional. The rep join
    supplies no column but repeated rep keys multiply lines. A missing rep
    code, or a missing customer, gives 'UNMAPPED'. The product table is not
    consulted, so lines of unknown parts stay.
    """
    cust = _customers_with_reps(staging, max_broadcast_rows).drop("salesrep_name")
    orders = staging.header.select(
        "company", "ordernum", "custnum", "orderdate", "cogs",
    ).join(cust, ["company", "custnum"], "left")
    lines = staging.line.select("company", "ordernum", "orderline", "partnum", "price", "orderqty")
    if hierarchy is None:
        lines = lines.where(is_known_company("company"))
    # Amounts are parsed and the hierarchy derived after the join, so the
    # line shuffle carries the raw columns only and the work runs per
    # reduce partition.
    fact = lines.join(orders, ["company", "ordernum"], "inner")
    fact = fact.select(
        "company", "ordernum", "orderline", "partnum", "orderdate", "custnum",
        F.coalesce(F.col("salesrepcode"), F.lit(config.UNMAPPED)).alias("salesrepcode"),
        A.price("price").alias("price"), A.quantity("orderqty").alias("orderqty"),
        A.price("cogs").alias("cogs"),
    ).withColumn("line_revenue", A.line_revenue("price", "orderqty"))
    return attach_hierarchy(fact, hierarchy, "inner").select(*FACT_COLUMNS)


def lines_with_orders(staging: Staging, max_broadcast_rows: int = config.MAX_BROADCAST_ROWS) -> DataFrame:
    """The fact's joined rows with the rep name and a `_known_customer` flag.

    The fact is these rows; the sales rollup is the rows whose customer
    matched, since both take the same header, rep fan-out and hierarchy and
    differ only in the inner customer join.
    """
    cust = _customers_with_reps(staging, max_broadcast_rows).withColumn("_known_customer", F.lit(True))
    orders = staging.header.select("company", "ordernum", "custnum", "orderdate", "cogs").join(
        cust, ["company", "custnum"], "left")
    lines = staging.line.select("company", "ordernum", "orderline", "partnum", "price", "orderqty")
    lines = lines.where(is_known_company("company"))
    joined = priced_lines(lines.join(orders, ["company", "ordernum"], "inner"))
    return attach_hierarchy(joined.withColumn("cogs", A.price("cogs")), None, "inner")


def fact_and_rollup(staging: Staging, max_broadcast_rows: int = config.MAX_BROADCAST_ROWS
                    ) -> tuple[DataFrame, DataFrame]:
    """The fact and the sales rollup, both derived from lines_with_orders."""
    joined = lines_with_orders(staging, max_broadcast_rows)
    fact = joined.withColumn(
        "salesrepcode", F.coalesce(F.col("salesrepcode"), F.lit(config.UNMAPPED))).select(*FACT_COLUMNS)
    rollup = joined.where(F.col("_known_customer")).select(*ROLLUP_COLUMNS)
    return fact, rollup


def dim_customer(customer: DataFrame, hierarchy: DataFrame | None = None) -> DataFrame:
    """One row per customer row of a known company; NULL rep code becomes 'UNMAPPED'."""
    df = customer.select(
        "custnum", "custid", F.col("name").alias("customer_name"),
        F.coalesce(F.col("salesrepcode"), F.lit(config.UNMAPPED)).alias("salesrepcode"),
        "company",
    )
    return attach_hierarchy(df, hierarchy, "inner").select(
        "custnum", "custid", "customer_name", "salesrepcode", "company", "entity", "region")


def dim_product(item: DataFrame, hierarchy: DataFrame | None = None) -> DataFrame:
    """One row per product row of a known company; NULL category becomes 'UNMAPPED'."""
    df = item.select(
        "partnum",
        F.coalesce(F.col("product_category"), F.lit(config.UNMAPPED)).alias("product_category"),
        "company",
    )
    return attach_hierarchy(df, hierarchy, "inner").select(
        "partnum", "product_category", "company", "entity", "region")


def dim_date(fact: DataFrame, fiscal_start_month: int = 1) -> DataFrame:
    """Every day from the fact's first order date to its last, with calendar and fiscal labels.

    A fiscal year begins with the given month and is named after the calendar year in which it ends.
    """
    day = order_date("orderdate")
    span = fact.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    year, month = F.year("date"), F.month("date")
    fiscal_year = year + F.when((month >= fiscal_start_month) & F.lit(fiscal_start_month > 1), 1).otherwise(0)
    fiscal_quarter = F.floor(F.pmod(month - fiscal_start_month, F.lit(12)) / 3) + 1
    return days.select(
        "date", F.date_format("date", "yyyy-MM").alias("month"), F.format_string("%04d-Q%d", year, F.quarter("date")).alias("quarter"),
        year.alias("year"), F.format_string("FY%04d", fiscal_year).alias("fiscal_year"),
        F.format_string("FY%04d-Q%d", fiscal_year, fiscal_quarter).alias("fiscal_quarter"))


def dim_salesrep(salesrep: DataFrame, hierarchy: DataFrame | None = None) -> DataFrame:
    """Every rep row; NULL code and name become 'UNMAPPED'; hierarchy where known."""
    df = salesrep.select(
        F.coalesce(F.col("salesrepcode"), F.lit(config.UNMAPPED)).alias("salesrepcode"),
        F.coalesce(F.col("name"), F.lit(config.UNMAPPED)).alias("salesrep_name"),
        "company",
    )
    return attach_hierarchy(df, hierarchy, "left").select(
        "salesrepcode", "salesrep_name", "company", "entity", "region")
