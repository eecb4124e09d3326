"""Customer versions, sales credited by them, drivers of revenue changes and restated months. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.operators import drivers, history, margin, restatement, star
from salesmart.sources.staging import SCHEMAS, read_staging
from tests import fixture as FX
from tests import plain

CUSTOMERS = [  # day of January 2024 on which the row was loaded, then the row
    (1, "acmeCA", "1", "c1", "One", "r1"), (1, "acmeCA", "1", "c1", None, "r9"), (5, "acmeCA", "1", "c1", "One", "r1"),
    (9, "acmeCA", "1", "c1", "One", "r2"), (9, "acmeCA", "1", "c1", "One", "r2"), (12, "acmeCA", "1", "c1", "One", None),
    (3, "acmeCA", "2", None, None, None), (4, "acmeCA", "2", None, None, None), (3, "bolt", "1", None, "B", ""),
    (3, None, "7", None, "N", "r1"), (3, "", "7", None, "N", "r1"), (3, "acmeCA", None, None, "N", "r1"),
]


def stamp(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 12)


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame([(*c, stamp(day)) for day, *c in CUSTOMERS], SCHEMAS["customer_account"])


def test_each_change_of_a_customer_is_a_version(customers):
    got = history.dim_customer_history(customers.repartition(5).unionByName(customers))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("acmeCA", "1", "c1", "One", "r1", "acme", "CA", stamp(1), stamp(9), False),
        ("acmeCA", "1", "c1", "One", "r2", "acme", "CA", stamp(9), stamp(12), False),
        ("acmeCA", "1", "c1", "One", "UNMAPPED", "acme", "CA", stamp(12), None, True),
        ("acmeCA", "2", None, None, "UNMAPPED", "acme", "CA", stamp(3), None, True),
        ("bolt", "1", None, "B", "", "bolt", "OTHER", stamp(3), None, True)], key=str)


def test_sales_are_credited_to_the_rep_on_the_order_date(spark, customers):
    dates = ["2023-12-01", "2024-01-08", "2024-01-09", "2024-01-31", None]
    headers = [("acmeCA", str(i), "1", d, "1") for i, d in enumerate(dates)] + [("acmeCA", "9", "unknown", "2024-01-02", None),
                                                                               ("acmeCA", "10", None, "2024-01-02", None)]
    lines = [("acmeCA", n, "1", "P", str(10 ** i), "1") for i, n in enumerate(["0", "1", "2", "3", "4", "9", "10"])]
    lines += [("acmeCA", "2", "2", "P", None, "1"), ("acmeCA", "none", "1", "P", "5", "1")]
    st = FX.staging(spark, header=[*headers, headers[1]], line=lines)
    got = history.rep_credit_at_order_date(st.line, st.header, history.dim_customer_history(customers))
    assert {tuple(r) for r in got.collect()} == {
        ("acmeCA", "r1", Decimal(21), Decimal(0)), ("acmeCA", "r2", Decimal(100), Decimal(0)),
        ("acmeCA", "UNMAPPED", Decimal(1111000), Decimal(1111121))}


def test_effects_add_up_to_the_change(spark):
    def order(number, day, part, price, quantity):
        return ("acmeCA", number, "10", day, "1"), ("acmeCA", number, "1", part, price, quantity)

    pairs = [order("1", "2024-01-05", "A", "10", "3"), order("2", "2024-01-06", "B", "5", "2"), order("3", "2024-01-07", None, "1", "-1"),
             order("4", "2024-02-05", "A", "11", "4"), order("5", "2024-02-06", "C", "7", "1"), order("6", None, "A", "9", "9"),
             order("7", "2024-04-01", "A", "9", "9"), order("8", "2024-02-07", "A", None, "9")]
    fact = star.fct_sales_transaction(FX.staging(spark, header=[h for h, _ in pairs], line=[x for _, x in pairs]))
    got = [tuple(r) for r in drivers.revenue_change_drivers(fact).collect()]
    assert got == [("acmeCA", dt.date(2024, 2, 1), *map(Decimal, (12, 7, -10, 1, 10, 4)))]


def test_repeated_deliveries_count_once(spark):
    headers = [("acmeCA", "1", "10", "2024-01-05", "60"), ("acmeCA", "1", "10", "2024-01-05", "60")]
    lines = [("acmeCA", "1", "1", "P", "50", "2")] * 2 + [("acmeCA", "1", None, "P", "10", "1")] * 2
    st = FX.staging(spark, header=headers, line=lines)
    got = restatement.repeat_delivery_impact(star.fct_sales_transaction(st), st.line, st.header).collect()
    assert [tuple(r) for r in got] == [
        ("acmeCA", "2024-01", Decimal(440), Decimal(110), Decimal(330), Decimal("86.364"), Decimal("45.455"))]


def test_very_high_unit_prices_leave_no_residual(spark):
    fact = star.fct_sales_transaction(FX.staging(spark, line=[("acmeCA", "1", "1", "P", "500000000000.1234", "3"),
                                                               ("acmeCA", "1", "2", "P", "99999999999999.9999", "-7")]))
    assert [r.gross_margin for r in margin.gm_residual(fact).collect()] == [0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_tables_against_plain_python(spark, data_dir, scale):
    st = read_staging(spark, f"{data_dir}/{scale}")
    lines, headers, customers = ([r.asDict() for r in t.collect()] for t in (st.line, st.header, st.customer))
    dim = history.dim_customer_history(st.customer)
    versions = [(*c, s, *v[:2]) for c, of in plain.customer_versions(customers).items() for s, v in of]
    assert sorted(((r.company, r.custnum, r.valid_from, r.custid, r.customer_name) for r in dim.collect()), key=str) == sorted(versions, key=str)
    credit = {(r.company, r.salesrepcode): tuple(r)[2:] for r in history.rep_credit_at_order_date(st.line, st.header, dim).collect()}
    assert credit == plain.rep_credit(lines, headers, customers)
    fact = star.fct_sales_transaction(st)
    changes = {(r.company, r.revenue_month): tuple(r)[2:] for r in drivers.revenue_change_drivers(fact).collect()}
    assert changes == plain.change_drivers([r.asDict() for r in fact.collect()])
