"""Margins of parts, with each order's cost spread over its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import config
from salesmart.functions import amounts as A
from salesmart.operators.joins import same_key

ORDER = ("company", "ordernum", "orderdate")


def with_cost_share(fact: DataFrame) -> DataFrame:
    """The fact with `cost_share`, each line's part of its order's cost.

    The cost stands on every line of an order, and its greatest value counts. It is shared out by positive revenue; other lines bear nothing,
    unless no line of the order has any, when all bear the same. An order without a cost has NULL shares.

    Orders are summed apart and joined back, so that an order with very many lines can be split over tasks.
    """
    sold = F.when(F.col("line_revenue") > 0, F.col("line_revenue").cast("double")).otherwise(0.0)
    orders = fact.groupBy(*ORDER).agg(F.max("cogs").cast("double").alias("_cost"), F.sum(sold).alias("_sold"), F.count(F.lit(1)).alias("_lines"))
    part = F.when(F.col("_sold") > 0, sold / F.col("_sold")).otherwise(1 / F.col("_lines"))
    joined = fact.alias("line").join(orders.alias("order"), same_key("line", "order", ORDER))
    return joined.select("line.*", (F.col("_cost") * part).alias("cost_share"))


def margin_by_part(costed: DataFrame) -> DataFrame:
    """Revenue, cost and margin of each part; `costed` is the fact with cost shares. A NULL part is one of its own."""
    parts = costed.groupBy("company", "partnum").agg(A.total("line_revenue").alias("total_revenue"), F.sum("cost_share").alias("total_cost"))
    revenue = F.col("total_revenue").cast("double")
    return parts.withColumn("gm_percentage", F.try_divide(revenue - F.col("total_cost"), revenue) * 100)
