"""Customers as they were: versions with the period in which each held, and sales credited by them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart import config
from salesmart.functions import amounts as A
from salesmart.functions import hierarchy as H
from salesmart.functions.calendar import order_date

VERSION = ("custid", "name", "salesrepcode")
CUSTOMER = ("company", "custnum")


def dim_customer_history(customer: DataFrame) -> DataFrame:
    """One row for each version of each customer, valid from its load until the next version's.

    Of rows with one load stamp the greatest by (custid, name, salesrepcode) counts, and a version that changes none of these is none.
    So repeated rows and their order of arrival change nothing. Rows without a company or customer number are left out.
    """
    loaded = customer.where(H.is_known_company("company") & F.col("custnum").isNotNull()).groupBy(
        *CUSTOMER, F.col("etl_insert_date").alias("valid_from")).agg(F.max(F.struct(*VERSION)).alias("version"))
    by_load = Window.partitionBy(*CUSTOMER).orderBy("valid_from")
    before = F.lag(F.struct("version")).over(by_load)
    changed = loaded.withColumn("same", before.isNotNull() & before["version"].eqNullSafe(F.col("version"))).where(~F.col("same"))
    valid_to = F.lead("valid_from").over(by_load)
    return changed.withColumn("valid_to", valid_to).select(
        *CUSTOMER, "version.custid", F.col("version.name").alias("customer_name"),
        F.coalesce("version.salesrepcode", F.lit(config.UNMAPPED)).alias("salesrepcode"),
        H.entity("company").alias("entity"), H.region("company").alias("region"),
        "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def rep_credit_at_order_date(line: DataFrame, header: DataFrame, history: DataFrame) -> DataFrame:
    """Revenue of each sales rep by the customers' rep on the order date, beside that by their rep now.

    Sales are summed for each customer and day before they meet the customer's versions, so a customer who orders
    very often brings one row a day, and no version can multiply a sale. An order older than all versions takes
    the first one, an order without a date the current one, and an unknown customer has the rep `UNMAPPED`.
    """
    revenue = A.line_revenue(A.price("price"), A.quantity("orderqty"))
    orders = line.where(H.is_known_company("company")).groupBy("company", "ordernum").agg(F.sum(revenue).alias("revenue"))
    sales = orders.join(header.select("company", "ordernum", "custnum", order_date("orderdate").alias("day")), ["company", "ordernum"])
    sales = sales.groupBy(*CUSTOMER, "day").agg(F.sum("revenue").cast(config.TOTAL).alias("revenue"))
    versions = history.select(*CUSTOMER, F.to_date("valid_from").alias("day"), F.col("valid_from").alias("since"), F.col("salesrepcode").alias("rep"))
    # On a day with both, versions come before sales, as they hold for all of the day.
    events = versions.unionByName(sales, allowMissingColumns=True)
    by_day = Window.partitionBy(*CUSTOMER).orderBy(F.asc_nulls_last("day"), F.asc_nulls_last("since"))
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    later = by_day.rowsBetween(0, Window.unboundedFollowing)
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    unmapped = F.lit(config.UNMAPPED)
    then = F.coalesce(F.last("rep", ignorenulls=True).over(so_far), F.first("rep", ignorenulls=True).over(later), unmapped)
    now = F.coalesce(F.last("rep", ignorenulls=True).over(whole), unmapped)
    credited = events.select("company", "since", "revenue", then.alias("then"), now.alias("now")).where("since is null")
    nothing = F.lit(0).cast(config.TOTAL)
    roles = credited.select("company", F.explode(F.array(
        F.struct(F.col("then").alias("salesrepcode"), F.col("revenue").alias("credited"), nothing.alias("current")),
        F.struct(F.col("now").alias("salesrepcode"), nothing.alias("credited"), F.col("revenue").alias("current")))).alias("role"))
    return roles.groupBy("company", "role.salesrepcode").agg(
        *(F.coalesce(F.sum(f"role.{c}").cast(config.TOTAL), nothing).alias(f"{c}_revenue") for c in ("credited", "current")))
