"""Why a company's revenue changed from one month to the next."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import config
from salesmart.functions import amounts as A
from salesmart.functions.calendar import month_start

#: Types whose products and differences keep all their places.
_QUANTITY, _UNIT_PRICE, _EFFECT = "decimal(15,4)", "decimal(22,8)", "decimal(37,12)"


def _unit_price(revenue: Column, quantity: Column) -> Column:
    """revenue / quantity to eight places, rounded once and half away from zero; the quantity is positive.

    Whole-number division decides the last place, since a decimal quotient would already be rounded.
    """
    revenue, quantity = revenue.cast("decimal(26,8)"), quantity.cast(_QUANTITY)
    doubled = F.abs(revenue) * F.lit(200_000_000) + quantity
    divisor = F.when(quantity > 0, quantity * F.lit(2))
    units = ((doubled - doubled % divisor) / divisor).cast("decimal(22,0)")
    return (F.when(revenue < 0, -units).otherwise(units).cast("decimal(22,0)") * F.lit(Decimal("0.00000001"))).cast(_UNIT_PRICE)


def revenue_change_drivers(fact: DataFrame) -> DataFrame:
    """Each month's change in revenue for each company, split by part into effects that add up to it exactly.

    Parts sold in one of the two months only are `gained_parts` and `lost_parts`. For those sold in both, `volume_effect` is the change in
    quantity at the old average price and `price_effect` the rest. `other_change` comes from parts without a positive
    quantity in either month. Lines without a date or revenue are left out, and so are months that follow one without lines.

    The fact is summed once, by month and part. Each sum then counts for its own month and, as the old figure, for the next.
    """
    month = month_start("orderdate")
    lines = fact.where(month.isNotNull() & F.col("line_revenue").isNotNull())
    parts = lines.groupBy("company", month.alias("month"), "partnum").agg(
        F.sum("line_revenue").cast(config.TOTAL).alias("revenue"), F.sum("orderqty").cast("decimal(24,4)").alias("quantity"))
    both = parts.select("company", "partnum", F.explode(F.array(
        F.struct(F.col("month"), F.col("revenue").alias("r1"), F.col("quantity").alias("q1"), F.lit(None).cast(config.TOTAL).alias("r0"),
                 F.lit(None).cast("decimal(24,4)").alias("q0")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(None).cast(config.TOTAL).alias("r1"),
                 F.lit(None).cast("decimal(24,4)").alias("q1"), F.col("revenue").alias("r0"), F.col("quantity").alias("q0")))).alias("side"))
    pairs = both.groupBy("company", F.col("side.month").alias("revenue_month"), "partnum").agg(
        *(F.max(f"side.{c}").alias(c) for c in ("r1", "q1", "r0", "q0")))

    r1, q1, r0, q0 = (F.coalesce(F.col(c), F.lit(0)) for c in ("r1", "q1", "r0", "q0"))
    change = A.diff(r1, r0)
    sold_now, sold_before = q1 > 0, q0 > 0
    volume = F.when(sold_now & sold_before, (q1.cast("decimal(14,4)") - q0.cast("decimal(14,4)")) * _unit_price(r0, q0)).cast(_EFFECT)
    effects = {
        "revenue_change": change,
        "gained_parts": F.when(sold_now & ~sold_before, change),
        "lost_parts": F.when(~sold_now & sold_before, change),
        "other_change": F.when(~sold_now & ~sold_before, change),
        "volume_effect": volume,
        "price_effect": F.when(sold_now & sold_before, change.cast(_EFFECT) - volume),
    }
    kinds = {c: "decimal(38,12)" if c in ("volume_effect", "price_effect") else config.TOTAL for c in effects}
    sums = [F.coalesce(F.sum(e).cast(kinds[c]), F.lit(0).cast(kinds[c])).alias(c) for c, e in effects.items()]
    monthly = pairs.groupBy("company", "revenue_month").agg(*sums, F.count("r1").alias("now"), F.count("r0").alias("before"))
    return monthly.where("now > 0 and before > 0").select("company", "revenue_month", *effects)
