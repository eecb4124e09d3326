"""Latest-version merges: keep one current row per business key.

A row wins over another of the same key if its load stamp is later; rows
with the same stamp are ordered by their remaining columns as binary text
with NULL lowest. That order is total on distinct rows, so the merge is
associative and commutative: merging all rows at once, in batches, in any
order, or replaying a batch gives the same table.

Each merge is one aggregation, the greatest of a struct, which Spark
combines map-side; a key that is delivered many times never collects its
rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                  stamp: str = "etl_insert_date") -> DataFrame:
    """One row per key: the greatest by (stamp, *order), then by any other columns; NULL keys are left out."""
    ranked = [stamp, *order]
    ranked += [c for c in rows.columns if c not in (*keys, *ranked)]
    latest = rows.dropna(subset=list(keys)).groupBy(*keys).agg(F.max(F.struct(*ranked)).alias("_row"))
    return latest.select(*keys, "_row.*").select(*rows.columns)


CUSTOMER_KEY = ("company", "custnum")
CUSTOMER_ORDER = ("custid", "name", "salesrepcode")
LINE_KEY = ("company", "ordernum", "orderline")
LINE_ORDER = ("partnum", "price", "orderqty")
HEADER_KEY = ("company", "ordernum")
HEADER_ORDER = ("custnum", "orderdate", "cogs")


def latest_customer_snapshot(customer: DataFrame) -> DataFrame:
    return latest_by_key(customer, CUSTOMER_KEY, CUSTOMER_ORDER)


def upsert_order_lines(line: DataFrame) -> DataFrame:
    return latest_by_key(line, LINE_KEY, LINE_ORDER)


def upsert_order_headers(header: DataFrame) -> DataFrame:
    return latest_by_key(header, HEADER_KEY, HEADER_ORDER)
