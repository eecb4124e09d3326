"""Incremental refresh of the stored fact from rows loaded since the last run.

The fact is stored in buckets by a hash of (company, ordernum). A run finds every order touched by staging rows stamped
after the last watermark: new or re-sent lines and headers directly, changed customers through their
orders, changed reps through their customers' orders. It rebuilds exactly those orders and writes the
buckets that hold them to new files; the other buckets' files stay in use.

The watermark is switched together with the buckets, so a run that stops before that is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import star as S
from salesmart.operators.joins import bounded_broadcast
from salesmart.plans.buckets import BucketedTable, buckets_for
from salesmart.plans.storage import Warehouse, checkpoint_dir
from salesmart.sources.staging import Staging

FACT = "fct_sales_transaction_incremental"
ORDER = ("company", "ordernum")


def visible_until(staging: Staging, upto: dt.datetime | None) -> Staging:
    """The staging rows loaded up to `upto` (all rows when None)."""
    if upto is None:
        return staging
    keep = F.col("etl_insert_date") <= F.lit(upto).cast("timestamp")
    return Staging(*(t.where(keep) for t in (staging.line, staging.header, staging.customer,
                                             staging.salesrep, staging.item)))


def touched_orders(staging: Staging, since: dt.datetime) -> DataFrame:
    """Distinct (company, ordernum) whose fact rows may change because of rows after `since`."""
    new = F.col("etl_insert_date") > F.lit(since).cast("timestamp")
    direct = (staging.line.where(new).select("company", "ordernum")
              .unionByName(staging.header.where(new).select("company", "ordernum")))
    changed_reps = bounded_broadcast(staging.salesrep.where(new).select("company", "salesrepcode").distinct())
    via_rep = staging.customer.join(changed_reps, ["company", "salesrepcode"], "left_semi").select("company", "custnum")
    customers = staging.customer.where(new).select("company", "custnum").unionByName(via_rep).distinct()
    via_customer = staging.header.join(customers, ["company", "custnum"], "left_semi").select("company", "ordernum")
    return direct.unionByName(via_customer).distinct()


def refresh_fact(spark: SparkSession, wh: Warehouse, staging: Staging, upto: dt.datetime | None = None) -> DataFrame:
    """One run: bring the stored fact up to the rows loaded until `upto`; returns the stored fact."""
    visible = visible_until(staging, upto)
    stored = BucketedTable.current(wh, FACT, ORDER)
    stamps = [t.agg(F.max("etl_insert_date")).first()[0] for t in
              (visible.line, visible.header, visible.customer, visible.salesrep)]
    watermark = upto if upto is not None else max((s for s in stamps if s is not None), default=None)
    schema = S.fct_sales_transaction(visible).schema
    if stored is None or stored.watermark is None:
        empty = BucketedTable(FACT, ORDER, {}, buckets_for(visible.line.count()))
        stored = empty.replace(wh, S.fct_sales_transaction(visible), set(), watermark)
    else:
        checkpoint_dir(spark)
        touched = touched_orders(visible, stored.watermark).withColumn("bucket", stored.bucket()).checkpoint()
        hit = {r.bucket for r in touched.select("bucket").distinct().collect()}
        latest = max(x for x in (watermark, stored.watermark) if x is not None)
        if not hit:
            return stored.replace(wh, spark.createDataFrame([], schema), hit, latest).read(wh, schema)
        # If few orders changed, the other lines and fact rows are sorted out where they are read.
        orders = bounded_broadcast(touched.drop("bucket"))
        rebuilt = S.fct_sales_transaction(Staging(
            line=visible.line.join(orders, ["company", "ordernum"], "left_semi"),
            header=visible.header.join(orders, ["company", "ordernum"], "left_semi"),
            customer=visible.customer, salesrep=visible.salesrep, item=visible.item))
        kept = stored.read(wh, schema, hit).join(orders, ["company", "ordernum"], "left_anti").select(*S.FACT_COLUMNS)
        stored = stored.replace(wh, kept.unionByName(rebuilt), hit, latest)
    return stored.read(wh, schema)
