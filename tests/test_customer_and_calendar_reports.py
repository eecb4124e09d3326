"""Reports on customers, reps and categories, and the calendar, worked out by hand on the fixture."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from salesmart.operators import revenue as R
from salesmart.operators import star as S
from tests import fixture as FX

JAN, FEB, MAR, DEC = (dt.date(2024, m, 1) for m in (1, 2, 3, 12))


@pytest.fixture(scope="module")
def st(spark):
    return FX.staging(spark)


@pytest.fixture(scope="module")
def fact(st):
    return S.fct_sales_transaction(st).cache()


def rows(frame):
    found = [tuple(r) for r in frame.collect()]
    assert len(set(found)) == len(found)
    return set(found)


def test_customer_lifetime_revenue(fact):
    assert rows(R.customer_lifetime_revenue(fact)) == {
        ("acmeCA", "10", JAN, JAN, 1, Decimal(100)), ("acmeCA", "11", JAN, JAN, 1, Decimal(50)),
        ("acmeCA", "99", FEB, FEB, 1, Decimal(45)), ("acmeUSA", "10", JAN, DEC, 2, Decimal(200)),
        ("boltusa", "10", MAR, MAR, 1, None)}


def test_rep_coverage_has_idle_and_unmapped_reps(st, fact):
    assert rows(R.rep_customer_coverage(fact, S.dim_salesrep(st.salesrep))) == {
        ("acmeCA", "rep1", 1, 1, Decimal(100)), ("acmeCA", "UNMAPPED", 2, 2, Decimal(95)),
        ("acmeUSA", "rep1", 1, 2, Decimal(200)), ("acmeUSA", "UNMAPPED", 0, 0, None), ("boltusa", "rep9", 1, 1, None)}


def test_category_shares_of_a_month(st, fact):
    assert rows(R.category_month_mix(fact, st.item)) == {
        ("acmeCA", JAN, "Tools", Decimal(92), 92 / 150), ("acmeCA", JAN, "UNMAPPED", Decimal(58), 58 / 150),
        ("acmeCA", FEB, "UNKNOWN", Decimal(45), 1.0), ("acmeUSA", JAN, "UNKNOWN", Decimal(200), 1.0),
        ("acmeUSA", DEC, "UNKNOWN", Decimal(0), None), ("boltusa", MAR, "UNKNOWN", None, None)}


def test_revenue_by_category(st, fact):
    assert rows(R.revenue_by_category(fact, st.item)) == {
        ("acmeCA", "Tools", 3, Decimal(92)), ("acmeCA", "UNMAPPED", 1, Decimal(58)), ("acmeCA", "UNKNOWN", 1, Decimal(45)),
        ("acmeUSA", "UNKNOWN", 3, Decimal(200)), ("boltusa", "UNKNOWN", 1, None)}


def test_calendar_spans_the_order_dates(fact):
    days = {r.date: tuple(r)[1:] for r in S.dim_date(fact).collect()}
    assert len(days) == 361 and min(days) == dt.date(2024, 1, 5) and max(days) == dt.date(2024, 12, 30)
    assert days[dt.date(2024, 4, 1)] == ("2024-04", "2024-Q2", 2024, "FY2024", "FY2024-Q2")
    assert S.dim_date(fact.where("orderdate is null")).count() == 0


def test_fiscal_year_is_named_after_its_end(fact):
    days = {r.date: (r.fiscal_year, r.fiscal_quarter) for r in S.dim_date(fact, fiscal_start_month=4).collect()}
    assert days[dt.date(2024, 3, 31)] == ("FY2024", "FY2024-Q4")
    assert days[dt.date(2024, 4, 1)] == ("FY2025", "FY2025-Q1")
