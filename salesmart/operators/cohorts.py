"""Customer cohorts by first-order month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_start


def customer_cohort_retention(header: DataFrame) -> DataFrame:
    """Active customers per cohort and months since the cohort month.

    A customer is (company, custnum). Orders are first reduced to distinct
    customer-months, so a customer with many orders adds one row per month;
    the cohort month is the minimum of those, joined back on the customer key.
    """
    rows = header.where(F.col("company").isNotNull() & F.col("custnum").isNotNull()
                        & F.col("orderdate").isNotNull())
    active = rows.select("company", "custnum", month_start("orderdate").alias("month")).distinct()
    first = active.groupBy("company", "custnum").agg(F.min("month").alias("cohort_month"))
    j = active.join(first, ["company", "custnum"])
    since = F.months_between("month", "cohort_month").cast("int")
    counts = j.groupBy("company", "cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = first.groupBy("company", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, ["company", "cohort_month"]).select(
        "company", "cohort_month", "months_since", "active_customers", "cohort_size")
