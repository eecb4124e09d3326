"""Zero-revenue checks and repair of a stale fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import amounts as A

def _rev() -> F.Column:
    return F.col("line_revenue")

def _cogs() -> F.Column:
    return F.col("cogs")



def _zero_revenue_with_cost() -> F.Column:
    return (_rev() == 0) & (_cogs() > 0)


def zero_revenue_count(fact: DataFrame) -> DataFrame:
    """One row: the number of fact lines with line_revenue = 0 and cogs > 0."""
    return fact.agg(F.count(F.when(_zero_revenue_with_cost(), F.lit(1))).alias("zero_revenue_lines"))


def repair_line_revenue(fact: DataFrame) -> DataFrame:
    """Recompute revenue as price x orderqty on zero-revenue lines that carry cost.

    Lines with a NULL factor keep their value. The repair is a projection:
    idempotent, and a no-op on a freshly built fact.
    """
    fix = _zero_revenue_with_cost() & F.col("price").isNotNull() & F.col("orderqty").isNotNull()
    repaired = F.when(fix, A.line_revenue("price", "orderqty")).otherwise(_rev())
    return fact.withColumn("line_revenue", repaired)
