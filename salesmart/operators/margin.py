"""Monthly gross-margin variants over the order-line fact.

The order cost is repeated on every line of its order. These variants sum
it per line on purpose; they differ in how NULL, zero and negative revenue
are charged, and are kept apart so that each rule stays visible. The
order-capped margin, which counts each order's cost once, is in
salesmart.operators.validation.

Shared shape: one row per (company, revenue_month), where revenue_month is
the first day of the order month (a NULL date is its own group);
T = SUM(line_revenue); pct(x) = x / T x 100, NULL when T is 0 or NULL.
Every SUM skips NULL terms and is NULL when none remain.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import config
from salesmart.functions import amounts as A
from salesmart.functions.calendar import month_start
from salesmart.operators.joins import stored_once

def _rev() -> F.Column:
    return F.col("line_revenue")

def _cogs() -> F.Column:
    return F.col("cogs")

def _qty() -> F.Column:
    return F.col("orderqty")

def _price() -> F.Column:
    return F.col("price")

def _total() -> F.Column:
    return F.col("total_revenue")



def _monthly(fact: DataFrame, *aggs: Column) -> DataFrame:
    return (fact.groupBy("company", month_start("orderdate").alias("revenue_month"))
                .agg(A.total(_rev()).alias("total_revenue"), *aggs))


def _ordered(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc_nulls_last("company"), F.asc_nulls_last("revenue_month"))


def gm_raw_cogs(fact: DataFrame) -> DataFrame:
    """pct(T - SUM(cogs)): a NULL-cost line is pure profit, a NULL-revenue line still pays."""
    df = _monthly(fact, F.sum(_cogs()).alias("_cost"))
    return _ordered(df.select("company", "revenue_month", "total_revenue",
                              A.pct(A.diff(_total(), F.col("_cost")), _total()).alias("gm_percentage")))


def gm_zero_revenue_no_cogs(fact: DataFrame) -> DataFrame:
    """pct(SUM(rev - c)), c = 0 on zero-revenue lines and cogs otherwise."""
    c = F.when(_rev() == 0, F.lit(0)).otherwise(_cogs())
    df = _monthly(fact, F.sum(_rev() - c).alias("_margin"))
    return _ordered(df.select("company", "revenue_month", "total_revenue",
                              A.pct(F.col("_margin"), _total()).alias("gm_percentage")))


def gm_actual_vs_adjusted(fact: DataFrame, cost_ratio: Decimal = config.DEFAULT_COST_RATIO) -> DataFrame:
    """Actual pct(SUM(rev - cogs)) beside pct(SUM(rev - rev x cost_ratio))."""
    ratio = F.lit(Decimal(cost_ratio))
    df = _monthly(fact, F.sum(_rev() - _cogs()).alias("_actual"), F.sum(_rev() - _rev() * ratio).alias("_adjusted"))
    return _ordered(df.select(
        "company", "revenue_month", "total_revenue",
        A.pct(F.col("_actual"), _total()).alias("actual_gm_percentage"),
        A.pct_exact(F.col("_adjusted"), _total()).alias("adjusted_gm_percentage"),
    ))


def _unit_cost_sums(fact: DataFrame) -> DataFrame:
    kept = fact.where((_rev() > 0) & _cogs().isNotNull() & (_qty() > 0))
    return kept.groupBy("company").agg(
        F.sum(_cogs()).cast("decimal(22,4)").alias("_cost"),
        F.sum(_qty()).cast("decimal(20,4)").alias("_qty"),
    )


def avg_unit_cost(fact: DataFrame) -> DataFrame:
    """SUM(cogs) / SUM(orderqty) per company over lines with sales, cost and positive quantity."""
    return _unit_cost_sums(fact).select(
        "company",
        F.try_divide(F.col("_cost").cast("double"), F.col("_qty").cast("double")).alias("avg_unit_cost"),
    )


def gm_imputed_cogs(fact: DataFrame) -> DataFrame:
    """pct(T - SUM(e)): e = cogs on sold lines, qty x company unit cost on zero-revenue lines.

    The unit cost is the company's average (rounded to 12 places); other
    lines, negative revenue included, carry no cost. The fact is summed once,
    by month: a company's unit cost comes from its months, and is then
    applied to the quantity that each of them gave away.
    """
    sold, given = _rev() > 0, (_rev() == 0) & (_qty() > 0)
    known = sold & _cogs().isNotNull() & (_qty() > 0)
    months = stored_once(_monthly(
        fact, F.sum(F.when(sold, _cogs()).when(~given | given.isNull(), F.lit(0))).cast("decimal(36,8)").alias("_sold"),
        F.sum(F.when(given, _qty())).cast("decimal(20,4)").alias("_given"),
        F.sum(F.when(known, _cogs())).alias("_cost"), F.sum(F.when(known, _qty())).alias("_qty")))
    unit = months.groupBy("company").agg(F.round(F.try_divide(
        F.sum("_cost").cast("decimal(22,4)"), F.sum("_qty").cast("decimal(20,4)")), 12).cast("decimal(26,12)").alias("_unit"))
    # Whole and fractional part apart, so that no product exceeds 38 digits.
    fraction = (F.col("_unit") % F.lit(1)).cast("decimal(13,12)")
    whole = (F.col("_unit") - fraction).cast("decimal(17,0)")
    imputed = (F.col("_given") * whole).cast("decimal(36,8)") + (F.col("_given") * fraction).cast("decimal(36,8)")
    cost = F.coalesce(F.col("_sold") + imputed, F.col("_sold"), imputed)
    return _ordered(months.join(unit, "company", "left").select(
        "company", "revenue_month", "total_revenue", A.pct(A.diff(_total(), cost), _total()).alias("gm_percentage")))


def gm_raw_cogs_check(fact: DataFrame) -> DataFrame:
    """pct(SUM(rev - cogs)), a sum of differences; total_cost is SUM(qty x price)."""
    df = _monthly(fact, A.total(_qty() * _price()).alias("total_cost"), F.sum(_rev() - _cogs()).alias("_margin"))
    return _ordered(df.select("company", "revenue_month", "total_revenue", "total_cost",
                              A.pct(F.col("_margin"), _total()).alias("gm_percentage")))


def gm_proxy_cost(fact: DataFrame) -> DataFrame:
    """What-if margin with qty x price as the cost: 0 or NULL on a consistent fact."""
    df = _monthly(fact, A.total(_qty() * _price()).alias("total_cost"),
                  F.sum(_rev() - _qty() * _price()).alias("_margin"))
    return _ordered(df.select("company", "revenue_month", "total_revenue", "total_cost",
                              A.pct(F.col("_margin"), _total()).alias("gm_percentage")))


def gm_residual(fact: DataFrame) -> DataFrame:
    """SUM(rev - qty x round(rev / qty, 12)) over lines with a non-zero quantity.

    An amount, not a percentage: zero apart from the rounding of the unit
    price. The whole and the fractional part of the unit price are taken off
    one after the other, so that no product or difference exceeds 38 digits.
    """
    unit = F.round(F.try_divide(_rev(), _qty()), 12).cast("decimal(30,12)")
    fraction = (unit % F.lit(1)).cast("decimal(13,12)")
    whole = (unit - fraction).cast("decimal(18,0)")
    rest = (_rev() - _qty().cast("decimal(14,4)") * whole).cast("decimal(22,8)")
    term = F.when(_qty().isNotNull() & (_qty() != 0), rest - _qty().cast("decimal(14,4)") * fraction)
    df = _monthly(fact, F.sum(term).cast("decimal(38,12)").alias("gross_margin"))
    return _ordered(df.select("company", "revenue_month", "total_revenue", "gross_margin"))
