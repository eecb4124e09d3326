"""Monthly figures with every order counted once, beside those that repeated deliveries inflate."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart import config
from salesmart.functions import amounts as A
from salesmart.functions.calendar import month_label
from salesmart.functions.hierarchy import is_known_company
from salesmart.operators import merge, star, validation

STAMP = "etl_insert_date"
#: The end of a version that nothing has replaced.
OPEN_END = dt.date(9999, 12, 31)


def counted_once(line: DataFrame, header: DataFrame) -> DataFrame:
    """Order lines with their order's date and cost, each in its latest version.

    Lines without a line number have no key to be replaced by, so only exact repeats of them count once.
    """
    unnumbered = line.where(F.col("orderline").isNull()).drop(STAMP).distinct()
    lines = merge.upsert_order_lines(line).drop(STAMP).unionByName(unnumbered).where(is_known_company("company"))
    orders = merge.upsert_order_headers(header).select("company", "ordernum", "orderdate", A.price("cogs").alias("cogs"))
    return star.priced_lines(lines.join(orders, ["company", "ordernum"]))


def repeat_delivery_impact(fact: DataFrame, line: DataFrame, header: DataFrame) -> DataFrame:
    """Revenue and order-capped margin for each company and month as reported, and with repeats counted once."""
    sides = [("reported", fact), ("clean", counted_once(line, header))]
    rows = None
    for side, lines in sides:
        monthly = validation.gm_order_capped(validation.order_caps(lines)).select(
            "company", "revenue_month", F.col("total_revenue").alias(f"{side}_revenue"), F.col("gm_percentage").alias(f"{side}_gm_percentage"))
        rows = monthly if rows is None else rows.unionByName(monthly, allowMissingColumns=True)
    figures = [f"{side}_{figure}" for figure in ("revenue", "gm_percentage") for side, _ in sides]
    # Each side has one row for a month, so the greatest is the only value.
    both = rows.groupBy("company", "revenue_month").agg(*(F.max(c).alias(c) for c in figures))
    reported, clean = (F.coalesce(F.col(f"{side}_revenue"), F.lit(0)) for side, _ in sides)
    return both.select("company", "revenue_month", "reported_revenue", "clean_revenue",
                       A.diff(reported, clean).cast(config.TOTAL).alias("excess_revenue"), "reported_gm_percentage", "clean_gm_percentage")


def _monthly_versions(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Each key's row as it stood at month ends: `seen` is the first month start that has it, `until` the first that has another one."""
    latest = merge.latest_by_key(rows.withColumn("seen", _next_month()), (*keys, "seen"), order)
    return latest.withColumn("until", F.coalesce(F.lead("seen").over(Window.partitionBy(*keys).orderBy("seen")), F.lit(OPEN_END)))


def _next_month() -> Column:
    return F.add_months(F.trunc(STAMP, "month"), 1)


def margin_restatement_history(line: DataFrame, header: DataFrame) -> DataFrame:
    """How each month's revenue and margin, repeats counted once, stood at the end of every month of loading.

    One row for each month start at which a figure differs from the one before. The figures are those that a full run would
    have given on the rows loaded until then. A month whose orders have all moved away has NULL figures. Rows without a load stamp are left out.

    Each version of a line adds its revenue when it is first seen, and takes it back when it or its order is replaced. Summing these
    changes over time gives all month ends from one join.
    """
    stamped = line.where(F.col(STAMP).isNotNull())
    content = [c for c in line.columns if c != STAMP]
    unnumbered = stamped.where(F.col("orderline").isNull()).groupBy(*content).agg(F.min(_next_month()).alias("seen")).withColumn("until", F.lit(OPEN_END))
    lines = _monthly_versions(line, merge.LINE_KEY, merge.LINE_ORDER).drop(STAMP).unionByName(unnumbered).where(is_known_company("company"))
    orders = _monthly_versions(header, merge.HEADER_KEY, merge.HEADER_ORDER).select(
        "company", "ordernum", month_label("orderdate").alias("revenue_month"), A.price("cogs").alias("cogs"),
        F.col("seen").alias("order_seen"), F.col("until").alias("order_until"))
    sold = star.priced_lines(lines.join(orders, ["company", "ordernum"]))
    start, end, revenue = F.greatest("seen", "order_seen"), F.least("until", "order_until"), F.col("line_revenue")
    changes = F.array(*(F.struct(day.alias("as_of"), (revenue * sign).cast(config.REVENUE).alias("revenue"),
                                 F.when(revenue.isNotNull(), sign).otherwise(0).alias("priced")) for day, sign in ((start, 1), (end, -1))))
    order = ["company", "ordernum", "order_seen"]
    by_order = sold.where(start < end).select(*order, "order_until", "revenue_month", "cogs", F.inline(changes)).where(
        F.col("as_of") < F.lit(OPEN_END)).groupBy(*order, "order_until", "revenue_month", "cogs", "as_of").agg(
        F.sum("revenue").alias("revenue"), F.sum("priced").alias("priced"))
    # An order's cost comes with its first line and goes when the order is replaced.
    first = F.min("as_of").over(Window.partitionBy(*order))
    counted = by_order.withColumn("sign", F.when(F.col("as_of") == first, 1).when(F.col("as_of") == F.col("order_until"), -1).otherwise(0))
    monthly = counted.groupBy("company", "revenue_month", "as_of").agg(
        F.sum("revenue").alias("revenue"), F.sum("priced").alias("priced"), F.sum(F.col("cogs") * F.col("sign")).alias("cost"),
        F.sum(F.when(F.col("cogs").isNotNull(), F.col("sign")).otherwise(0)).alias("costed"))

    month = Window.partitionBy("company", "revenue_month").orderBy("as_of")
    until_now = month.rowsBetween(Window.unboundedPreceding, 0)
    total = F.when(F.sum("priced").over(until_now) > 0, F.sum("revenue").over(until_now)).cast(config.TOTAL)
    cost = F.when(F.sum("costed").over(until_now) > 0, F.sum("cost").over(until_now)).cast(config.TOTAL)
    figures = monthly.select("company", "revenue_month", "as_of", total.alias("total_revenue"), cost.alias("_cost")).withColumn(
        "gm_percentage", A.pct_rounded(A.diff("total_revenue", "_cost"), F.col("total_revenue")))
    before = [F.lag(c).over(month) for c in ("total_revenue", "gm_percentage")]
    same = before[0].eqNullSafe(F.col("total_revenue")) & before[1].eqNullSafe(F.col("gm_percentage"))
    change = A.diff(F.coalesce("total_revenue", F.lit(0)), F.coalesce(before[0], F.lit(0))).cast(config.TOTAL)
    return figures.select("*", change.alias("revenue_change"), (same & (F.row_number().over(month) > 1)).alias("_same")).where("not _same").select(
        "company", "revenue_month", "as_of", "total_revenue", "gm_percentage", "revenue_change")
