"""Discounts, margins and demand of parts. All rows written here are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.operators import part_margin, pricing, star
from salesmart.sources.staging import read_staging
from tests import fixture as FX
from tests import plain


def fact_of(spark, *lines):
    """A fact of orders with one customer each: (order, customer, date, cost, part, price, quantity)."""
    headers = {(n, c, d, cost): None for n, c, d, cost, *_ in lines}
    return star.fct_sales_transaction(FX.staging(
        spark, header=[("acmeCA", *h) for h in headers],
        line=[("acmeCA", n, str(i), *rest) for i, (n, _, _, _, *rest) in enumerate(lines)]))


def test_discounts_are_measured_from_the_median_price(spark):
    fact = fact_of(spark, ("1", "a", "2024-01-05", "1", "P", "10", "1"), ("2", "b", "2024-02-05", "1", "P", "7.0001", "2"),
                   ("3", "b", "2025-02-05", "1", "P", "3", "2"), ("4", None, None, "1", None, "5", "1"),
                   ("5", "c", "2024-02-05", "1", "P", "9", "-1"), ("6", "c", "2024-02-05", "1", "P", "0", "1"))
    got = {r.custnum: tuple(r)[2:] for r in pricing.discount_leakage(fact).collect()}
    assert got == {"a": (10, 0, 0.0), None: (5, 0, 0.0),
                   "b": (Decimal("20.0002"), Decimal("2.9999"), pytest.approx(2.9999 / 20.0002))}
    twice = {r.custnum: tuple(r)[2:] for r in pricing.discount_leakage(fact.unionByName(fact)).collect()}
    assert twice == {k: (2 * a, 2 * b, pytest.approx(c)) for k, (a, b, c) in got.items()}


def test_order_costs_are_shared_by_revenue(spark):
    fact = fact_of(spark, ("1", "a", "2024-01-05", "60", "P", "10", "1"), ("1", "a", "2024-01-05", "60", "Q", "20", "1"),
                   ("1", "a", "2024-01-05", "60", "R", "5", "-1"), ("2", "a", None, "8", "R", "0", "1"), ("2", "a", None, "8", None, None, "1"),
                   ("3", "a", "2024-01-05", None, "S", "4", "1"))
    got = {r.partnum: tuple(r)[2:] for r in part_margin.margin_by_part(part_margin.with_cost_share(fact)).collect()}
    assert got == {"P": (10, 20.0, -100.0), "Q": (20, 40.0, -100.0), "R": (-5, 4.0, pytest.approx(180.0)), None: (None, 4.0, None), "S": (4, None, None)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_tables_against_plain_python(spark, data_dir, scale):
    fact = star.fct_sales_transaction(read_staging(spark, f"{data_dir}/{scale}"))
    rows = [r.asDict() for r in fact.collect()]
    assert {(r.company, r.custnum): (r.total_revenue, r.discount) for r in pricing.discount_leakage(fact).collect()} == plain.discounts(rows)
    costs = {(r.company, r.partnum): r.total_cost for r in part_margin.margin_by_part(part_margin.with_cost_share(fact)).collect()}
    assert costs == {k: None if v is None else pytest.approx(float(v)) for k, v in plain.part_costs(rows).items()}
