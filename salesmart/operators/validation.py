"""Order-capped margin, the validation view and reconciliation checks.

The order cost repeats on every line of its order; here it is counted once
per order by collapsing lines to (ordernum, company, orderdate) first.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import config
from salesmart.functions import amounts as A
from salesmart.functions.calendar import month_label
from salesmart.functions import hierarchy as H

def _total() -> F.Column:
    return F.col("total_revenue")



def order_caps(fact: DataFrame) -> DataFrame:
    """One row per (ordernum, company, orderdate text): summed revenue, maximum cost.

    Run on a freshly joined fact this aggregate reuses the fact's hash
    partitioning on (company, ordernum) and adds no shuffle.
    """
    return fact.groupBy("ordernum", "company", "orderdate").agg(
        A.total("line_revenue").alias("line_revenue"),
        F.max("cogs").alias("max_cogs_per_order"),
    )


def gm_order_capped(caps: DataFrame) -> DataFrame:
    """Monthly revenue and margin per company with each order's cost once, rounded to 3 places."""
    monthly = caps.groupBy("company", month_label("orderdate").alias("revenue_month")).agg(
        A.total("line_revenue").alias("total_revenue"),
        F.sum("max_cogs_per_order").alias("_cost"),
    )
    return monthly.select(
        "company", "revenue_month", "total_revenue",
        A.pct_rounded(A.diff(_total(), F.col("_cost")), _total()).alias("gm_percentage"),
    )


def gm_month_over_month(monthly: DataFrame) -> DataFrame:
    """Each company-month of the order-capped margin beside the previous calendar month.

    `monthly` is the output of gm_order_capped. The previous figures and the
    changes are NULL when the calendar month before has no orders, and for
    the NULL-date group. Both sides are monthly aggregates, so the self-join
    is small whatever the size of the fact.
    """
    first_day = F.to_date(F.concat(F.col("revenue_month"), F.lit("-01")))
    cur = monthly.withColumn("_prev_month", F.date_format(F.add_months(first_day, -1), "yyyy-MM"))
    prev = monthly.select(
        F.col("company").alias("_p_company"), F.col("revenue_month").alias("_p_month"),
        F.col("total_revenue").alias("prev_total_revenue"), F.col("gm_percentage").alias("prev_gm_percentage"))
    j = cur.join(prev, cur["company"].eqNullSafe(prev["_p_company"]) & (cur["_prev_month"] == prev["_p_month"]),
                 "left")
    return j.select(
        "company", "revenue_month", "total_revenue", "gm_percentage",
        "prev_total_revenue", "prev_gm_percentage",
        A.diff(F.col("total_revenue"), F.col("prev_total_revenue")).cast(config.TOTAL).alias("revenue_change"),
        (F.col("gm_percentage") - F.col("prev_gm_percentage")).cast("decimal(33,3)").alias("gm_change"),
    )


def company_rank(company_order: Sequence[str]) -> F.Column:
    """Position of the company in the priority list; unlisted companies share the last rank."""
    rank = F.lit(len(company_order) + 1)
    expr = None
    for i, name in enumerate(company_order, start=1):
        expr = F.when(F.col("company") == name, F.lit(i)) if expr is None else expr.when(
            F.col("company") == name, F.lit(i))
    return rank if expr is None else expr.otherwise(rank)


def validation_view(fact: DataFrame,
                    company_order: Sequence[str] = config.DEFAULT_COMPANY_ORDER) -> DataFrame:
    """Order-capped monthly margin, sorted by company priority, month (NULL last), company."""
    monthly = gm_order_capped(order_caps(fact))
    return monthly.orderBy(company_rank(company_order), F.asc_nulls_last("revenue_month"),
                           F.asc_nulls_last("company"))


def gm_by_region_order_capped(fact: DataFrame, case_sensitive: bool = True) -> DataFrame:
    """Monthly revenue and order-capped margin per region."""
    caps = order_caps(fact).withColumn("region", H.region("company", case_sensitive=case_sensitive))
    monthly = caps.groupBy("region", month_label("orderdate").alias("revenue_month")).agg(
        A.total("line_revenue").alias("total_revenue"),
        F.sum("max_cogs_per_order").alias("_cost"),
    )
    return monthly.select("region", "revenue_month", "total_revenue",
                          A.pct(A.diff(_total(), F.col("_cost")), _total()).alias("gm_percentage"))


def gm_by_salesrep_order_capped(fact: DataFrame) -> DataFrame:
    """Revenue and margin per (company, rep code) with each order's cost counted once."""
    orders = fact.groupBy("company", "ordernum", "orderdate", "salesrepcode").agg(
        F.sum("line_revenue").alias("_rev"), F.max("cogs").alias("_cost"))
    per_rep = orders.groupBy("company", "salesrepcode").agg(
        F.count(F.lit(1)).alias("order_count"),
        A.total("_rev").alias("total_revenue"),
        F.sum("_cost").cast("decimal(38,4)").alias("total_cost"),
    )
    return per_rep.select("company", "salesrepcode", "order_count", "total_revenue", "total_cost",
                          A.pct(A.diff(_total(), F.col("total_cost")), _total()).alias("gm_percentage"))


def validation_diff(actual: DataFrame, expected: DataFrame,
                    tolerance: Decimal | float = 0) -> DataFrame:
    """Label each company-month as match, mismatch, missing (expected only) or unexpected.

    Rows pair on company and revenue_month with NULLs equal. Two values match
    when both are NULL or they differ by at most `tolerance`.
    """
    a = actual.select(
        F.col("company").alias("a_company"), F.col("revenue_month").alias("a_month"),
        F.col("total_revenue").alias("a_rev"), F.col("gm_percentage").alias("a_gm"),
        F.lit(True).alias("a_present"))
    e = expected.distinct().select(
        F.col("company").alias("e_company"), F.col("revenue_month").alias("e_month"),
        F.col("total_revenue").cast(config.TOTAL).alias("e_rev"),
        F.col("gm_percentage").cast(config.PERCENT_3).alias("e_gm"),
        F.lit(True).alias("e_present"))
    cond = F.col("a_company").eqNullSafe(F.col("e_company")) & F.col("a_month").eqNullSafe(F.col("e_month"))
    j = a.join(e, cond, "full")
    tol = F.lit(Decimal(str(tolerance)))

    def same(x: str, y: str) -> F.Column:
        both_null = F.col(x).isNull() & F.col(y).isNull()
        close = F.coalesce(F.abs(A.diff(F.col(x), F.col(y))) <= tol, F.lit(False))
        return both_null | close

    status = (F.when(F.col("a_present").isNull(), F.lit("missing"))
               .when(F.col("e_present").isNull(), F.lit("unexpected"))
               .when(same("a_rev", "e_rev") & same("a_gm", "e_gm"), F.lit("match"))
               .otherwise(F.lit("mismatch")))
    return j.select(
        F.when(F.col("a_present"), F.col("a_company")).otherwise(F.col("e_company")).alias("company"),
        F.when(F.col("a_present"), F.col("a_month")).otherwise(F.col("e_month")).alias("revenue_month"),
        A.diff(F.col("a_rev"), F.col("e_rev")).cast(config.TOTAL).alias("revenue_delta"),
        (F.col("a_gm") - F.col("e_gm")).cast("decimal(33,3)").alias("gm_delta"),
        status.alias("status"),
    )


def stage_totals(df: DataFrame, name: str) -> DataFrame:
    """Rows and revenue per company for one stage; NULL company is its own group."""
    return df.groupBy("company").agg(
        F.count(F.lit(1)).alias("row_count"), A.total("line_revenue").alias("revenue"),
    ).select("company", F.lit(name).alias("stage"), "row_count", "revenue")


def fact_and_rollup_totals(joined: DataFrame, matched: str = "_known_customer") -> DataFrame:
    """The fact and rollup stage totals in one aggregation over the fact's joined rows.

    The rollup keeps exactly the rows whose customer matched, so both stages
    come from one pass: all rows for the fact, matched rows for the rollup.
    """
    hit = F.coalesce(F.col(matched), F.lit(False))
    per_company = joined.groupBy("company").agg(
        F.count(F.lit(1)).alias("_fact_rows"), A.total("line_revenue").alias("_fact_rev"),
        F.count(F.when(hit, F.lit(1))).alias("_rollup_rows"),
        A.total(F.when(hit, F.col("line_revenue"))).alias("_rollup_rev"),
    )
    fact = per_company.select("company", F.lit("fact").alias("stage"),
                              F.col("_fact_rows").alias("row_count"), F.col("_fact_rev").alias("revenue"))
    rollup = per_company.where(F.col("_rollup_rows") > 0).select(
        "company", F.lit("rollup").alias("stage"),
        F.col("_rollup_rows").alias("row_count"), F.col("_rollup_rev").alias("revenue"))
    return fact.unionByName(rollup)


def reconcile_stage_totals(stats: DataFrame) -> DataFrame:
    """Fill every (company, stage) pair and add deltas against the source stage.

    `stats` holds (company, stage, row_count, revenue) for the stages
    'source', 'fact' and 'rollup'. A stage without rows for a company shows
    0 rows and NULL revenue. Each company's stages are put side by side first,
    so the totals are computed once.
    """
    stages = ("source", "fact", "rollup")
    companies = stats.groupBy("company").agg(*(
        F.max(F.when(F.col("stage") == stage, F.col(c))).alias(f"{stage}_{c}") for stage in stages for c in ("row_count", "revenue")))

    def count(stage: str) -> F.Column:
        return F.coalesce(F.col(f"{stage}_row_count"), F.lit(0)).cast("bigint")

    return companies.select("company", F.inline(F.array(*(F.struct(
        F.lit(stage).alias("stage"), count(stage).alias("row_count"), F.col(f"{stage}_revenue").alias("revenue"),
        (count(stage) - count("source")).alias("row_delta"),
        A.diff(F.col(f"{stage}_revenue"), F.col("source_revenue")).cast(config.TOTAL).alias("revenue_delta"),
    ) for stage in stages))))


def source_reconciliation(source_lines: DataFrame, fact: DataFrame, rollup: DataFrame) -> DataFrame:
    """Row counts and revenue per company and stage, with deltas against the source lines.

    `source_lines` are priced order lines. Every company seen in any stage
    gets a row for each stage; a stage without rows shows 0 rows and NULL
    revenue. NULL company is its own group.
    """
    stats = (stage_totals(source_lines, "source").unionByName(stage_totals(fact, "fact"))
             .unionByName(stage_totals(rollup, "rollup")))
    return reconcile_stage_totals(stats)
