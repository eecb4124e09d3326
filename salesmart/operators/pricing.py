"""Revenue given away by selling below a part's usual price."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart import config
from salesmart.functions.calendar import order_date
from salesmart.operators.joins import same_key, stored_once

PART_YEAR = ("company", "partnum", "year")
#: Types whose product keeps all its places.
_PRICE_GAP, _QUANTITY = "decimal(19,5)", "decimal(18,4)"


def usual_prices(sold: DataFrame) -> DataFrame:
    """The exact median price of each part and year; `sold` has `rows`, the sales at each `price`.

    A price is a middle one if as many sales lie at or below it as above, or the other way round. Sales are counted by price
    first, so a part that is sold very often costs no more than its different prices do.
    """
    prices = sold.groupBy(*PART_YEAR, "price").agg(F.sum("rows").alias("rows"))
    part = Window.partitionBy(*PART_YEAR).rowsBetween(Window.unboundedPreceding, 0)
    ranked = prices.select(*PART_YEAR, "price", "rows", F.sum("rows").over(part.orderBy("price")).alias("up_to"),
                           F.sum("rows").over(part.orderBy(F.desc("price"))).alias("from"))
    lower = F.min(F.when(F.col("up_to") >= F.col("from") - F.col("rows"), F.col("price")))
    upper = F.max(F.when(F.col("from") >= F.col("up_to") - F.col("rows"), F.col("price")))
    return ranked.groupBy(*PART_YEAR).agg(((lower + upper) * F.lit(Decimal("0.5"))).cast(_PRICE_GAP).alias("usual_price"))


def discount_leakage(fact: DataFrame) -> DataFrame:
    """Each customer's revenue, and what more it would have been had nothing been sold below the part's usual price.

    The usual price is the median over the company's sales of the part in the order's calendar year. Only lines with a positive price and
    quantity count. Prices above the usual one offset nothing. Lines without part or date have a usual price of their own.
    """
    sold = stored_once(fact.where("price > 0 and orderqty > 0").groupBy(
        "company", "custnum", "partnum", F.year(order_date("orderdate")).alias("year"), "price").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("orderqty").cast(_QUANTITY).alias("quantity"), F.sum("line_revenue").cast(config.TOTAL).alias("revenue")))
    usual = usual_prices(sold).alias("usual")
    priced = sold.alias("sold").join(usual, same_key("sold", "usual", PART_YEAR)).select("sold.*", "usual_price")
    gap = (F.col("usual_price") - F.col("price")).cast(_PRICE_GAP)
    customers = priced.groupBy("company", "custnum").agg(
        F.sum("revenue").cast(config.TOTAL).alias("total_revenue"),
        F.sum(F.when(gap > 0, gap * F.col("quantity")).otherwise(F.lit(0))).cast("decimal(38,9)").alias("discount"))
    return customers.withColumn("discount_share", F.try_divide(F.col("discount").cast("double"), F.col("total_revenue").cast("double")))
