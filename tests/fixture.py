"""A 30-row hand fixture of five staging tables.

The rows are made up for the tests. Expected values were worked out by hand
from the rules each operator states.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from salesmart.sources.staging import SCHEMAS, Staging

STAMP = dt.datetime(2024, 6, 1, 12, 0, 0)

HEADER = [
    ("acmeCA", "1", "10", "2024-01-05", "60"),
    ("acmeCA", "2", "11", "2024-01-20", None),
    ("acmeCA", "3", "99", "2024-02-01", "30"),
    ("acmeUSA", "1", "10", "2024-01-31", "150"),
    ("acmeUSA", "2", "10", "2024-12-30", "20"),
    ("boltusa", "1", "10", "2024-03-15", "10"),
    ("boltusa", "2", "10", "2024-03-16", "5"),
]
LINE = [
    ("acmeCA", "1", "1", "P1", "10.50", "4"),
    ("acmeCA", "1", "2", "P2", "29", "2"),
    ("acmeCA", "1", "3", "P1", "0", "3"),
    ("acmeCA", "2", "1", "P1", "25", "2"),
    ("acmeCA", "3", "1", "P9", "15", "3"),
    ("acmeCA", "01", "1", "P1", "7", "1"),
    ("acmeUSA", "1", "1", "P1", "100", "3"),
    ("acmeUSA", "1", "2", "P1", "100", "-1"),
    ("acmeUSA", "2", "1", "P1", "5", "0"),
    ("boltusa", "1", "1", "P1", None, "2"),
]
CUSTOMER = [
    ("acmeCA", "10", "C10", "North Shop", "rep1"),
    ("acmeCA", "11", "C11", "Lake Shop", None),
    ("acmeUSA", "10", "U10", "Main Street", "rep1"),
    ("boltusa", "10", "B10", "Bolt Buyer", "rep9"),
    (None, "12", "X12", "No Company", "rep1"),
]
SALESREP = [
    ("acmeCA", "rep1", "Rep One"),
    ("acmeUSA", "rep1", None),
    ("acmeUSA", None, "Rep Three"),
    (None, "rep4", "Rep Four"),
]
ITEM = [
    ("acmeCA", "P1", "Tools"),
    ("acmeCA", "P2", None),
    ("AFRICA", "P1", "Toys"),
    (None, "P3", "Toys"),
]


def frame(spark: SparkSession, table: str, rows: list[tuple]):
    return spark.createDataFrame([r + (STAMP,) for r in rows], SCHEMAS[table])


def staging(spark: SparkSession, header=HEADER, line=LINE, customer=CUSTOMER, salesrep=SALESREP,
            item=ITEM) -> Staging:
    return Staging(
        line=frame(spark, "order_line", line),
        header=frame(spark, "order_header", header),
        customer=frame(spark, "customer_account", customer),
        salesrep=frame(spark, "sales_rep", salesrep),
        item=frame(spark, "product_item", item),
    )
