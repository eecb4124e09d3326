"""Decimal parsing and margin arithmetic.

Staging amounts are text. They are read with strict casts (a malformed value
raises an error under ANSI mode) and rounded half away from zero to four
places. Ratios are computed from exact decimal sums.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart import config

DIFF_OPERAND = DecimalType(36, 8)
WHOLE_OPERAND = "decimal(26,8)"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price(c: Column | str) -> Column:
    """Text amount to DECIMAL(18,4); surrounding spaces are ignored."""
    return F.trim(as_col(c)).cast(config.PRICE)


def quantity(c: Column | str) -> Column:
    """Text quantity to DECIMAL(14,4); fractions and negatives are kept."""
    return F.trim(as_col(c)).cast(config.QTY)


def line_revenue(p: Column | str, q: Column | str) -> Column:
    """Exact price times quantity as DECIMAL(24,8); NULL if either is NULL."""
    return (as_col(p) * as_col(q)).cast(config.REVENUE)


def total(c: Column | str) -> Column:
    """SUM of revenue-like decimals, widened to DECIMAL(38,8)."""
    return F.sum(as_col(c)).cast(config.TOTAL)


def diff(a: Column, b: Column) -> Column:
    """Exact a - b of two sums.

    Both sides are narrowed to DECIMAL(36,8) first: subtracting two
    DECIMAL(38,8) values would make Spark drop a decimal place to stay
    within 38 digits.
    """
    return as_col(a).cast(DIFF_OPERAND) - as_col(b).cast(DIFF_OPERAND)


def pct(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator x 100 as a double; NULL on a zero or NULL divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)


def pct_exact(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator x 100, divided as decimals and then given as a double."""
    return F.try_divide(numerator.cast("decimal(28,10)") * F.lit(100), denominator.cast(WHOLE_OPERAND)).cast("double")


def pct_rounded(numerator: Column, denominator: Column) -> Column:
    """Exact percentage, rounded once to three places, half away from zero.

    Whole-number division decides the last place: a decimal quotient would
    already be rounded before it is rounded to three places.
    """
    num, den = numerator.cast(WHOLE_OPERAND), denominator.cast(WHOLE_OPERAND)
    divisor = F.nullif(F.abs(den) * F.lit(2), F.lit(0))
    doubled = F.abs(num) * F.lit(200_000) + F.abs(den)
    thousandths = ((doubled - doubled % divisor) / divisor).cast("decimal(29,0)")
    return (F.when((num < 0) != (den < 0), -thousandths).otherwise(thousandths) * F.lit(Decimal("0.001"))).cast(config.PERCENT_3)
