"""Jobs that take data as it arrives end like one run over everything, also after stops. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.operators import star
from salesmart.plans import incremental
from salesmart.plans.buckets import BucketedTable
from salesmart.plans.storage import Warehouse
from salesmart.sources.staging import SCHEMAS, Staging
from salesmart.streaming import monthly_revenue
from tests import fixture as FX


def test_lines_and_headers_meet_whichever_comes_first(spark, tmp_path):
    lines, headers, state = (str(tmp_path / x) for x in ("lines", "headers", "state"))
    st = FX.staging(spark)

    def arrive(line_orders: str, header_orders: str) -> set:
        st.line.where(line_orders).coalesce(1).write.mode("append").parquet(lines)
        st.header.where(header_orders).coalesce(1).write.mode("append").parquet(headers)
        monthly_revenue.start(spark, lines, headers, state).awaitTermination()
        return {tuple(r) for r in monthly_revenue.current_totals(spark, state).collect()}

    arrive("ordernum = '1'", "ordernum = '2'")
    arrive("ordernum = '2'", "ordernum = '1'")
    arrive("ordernum not in ('1', '2')", "ordernum = '3'")
    got = arrive("false", "company = 'acmeCA' and ordernum = '3'")  # this header is sent again
    jan, feb, mar, dec = (dt.date(2024, m, 1) for m in (1, 2, 3, 12))
    assert got == {("acmeCA", jan, 4, Decimal(150)), ("acmeCA", feb, 2, Decimal(90)), ("acmeUSA", jan, 2, Decimal(200)),
                   ("acmeUSA", dec, 1, Decimal(0)), ("boltusa", mar, 1, None)}
    # A batch that is repeated after a stop counts nothing twice.
    monthly_revenue.add_batch(spark, state, st.line.limit(0), st.header.where("company = 'acmeCA' and ordernum = '3'"), 3)
    assert {tuple(r) for r in monthly_revenue.current_totals(spark, state).collect()} == got


def loads(spark, day_of: dict) -> Staging:
    """The fixture's rows, loaded on the given day of their order, customer or rep."""
    def dated(table: str, rows: list[tuple], key: int):
        return spark.createDataFrame([(*r, dt.datetime(2024, 6, day_of.get((table, r[key]), 1))) for r in rows], SCHEMAS[table])

    return Staging(dated("order_line", FX.LINE, 1), dated("order_header", FX.HEADER, 1), dated("customer_account", FX.CUSTOMER, 1),
                   dated("sales_rep", FX.SALESREP, 1), dated("product_item", FX.ITEM, 1))


def test_a_refresh_that_stops_loses_no_order(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path))
    staging = loads(spark, {("order_line", "2"): 5, ("order_header", "3"): 6, ("customer_account", "11"): 7, ("sales_rep", "rep1"): 8})

    def rows(fact):
        return sorted(map(str, fact.collect()))

    for day in (2, 5, 6, 7, 8, 9):
        upto = dt.datetime(2024, 6, day)
        before = BucketedTable.current(wh, incremental.FACT, incremental.ORDER)
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
            patch.setattr(Warehouse, "publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
            incremental.refresh_fact(spark, wh, staging, upto)
        assert BucketedTable.current(wh, incremental.FACT, incremental.ORDER) == before
        want = rows(star.fct_sales_transaction(incremental.visible_until(staging, upto)))
        assert rows(incremental.refresh_fact(spark, wh, staging, upto)) == want
    after = BucketedTable.current(wh, incremental.FACT, incremental.ORDER)
    incremental.refresh_fact(spark, wh, staging, dt.datetime(2024, 6, 10))
    assert BucketedTable.current(wh, incremental.FACT, incremental.ORDER).paths == after.paths  # nothing new, so every bucket keeps its files


def test_a_refresh_without_new_rows_joins_nothing(spark, tmp_path, monkeypatch):
    wh, staging, plans = Warehouse(spark, str(tmp_path)), loads(spark, {}), []
    replace = BucketedTable.replace

    def watched(table, wh, rows, *more):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return replace(table, wh, rows, *more)

    monkeypatch.setattr(BucketedTable, "replace", watched)
    facts = [incremental.refresh_fact(spark, wh, staging, dt.datetime(2024, 6, day)) for day in (9, 10)]
    assert ["Join" in plan for plan in plans] == [True, False]
    assert sorted(map(str, facts[0].collect())) == sorted(map(str, facts[1].collect()))
    assert BucketedTable.current(wh, incremental.FACT, incremental.ORDER).watermark == dt.datetime(2024, 6, 10)
