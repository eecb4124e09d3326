"""Compare a Spark result with the reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return float(v.quantize(Decimal(1).scaleb(-places))) + 0.0
    if isinstance(v, float):
        return float(Decimal(repr(v)).quantize(Decimal(1).scaleb(-places))) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalized(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, places: int = 6) -> tuple[Counter, Counter]:
    """(rows only in Spark, rows only in DuckDB) after rounding numbers to `places`."""
    got = normalized([tuple(r) for r in spark_df.collect()], places)
    want = normalized(con.execute(sql).fetchall(), places)
    return got - want, want - got
