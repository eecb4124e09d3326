"""Golden results on the hand fixture: joins, NULLs, fan-out, rounding and order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.operators import hierarchy as HI
from salesmart.operators import margin as M
from salesmart.operators import repair as RP
from salesmart.operators import revenue as R
from salesmart.operators import star as S
from salesmart.operators import validation as V
from tests import fixture as FX


@pytest.fixture(scope="module")
def st(spark):
    return FX.staging(spark)


@pytest.fixture(scope="module")
def fact(st):
    return S.fct_sales_transaction(st).cache()


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_hierarchy_suffix_rule(st):
    got = {tuple(r) for r in HI.company_hierarchy(st).collect()}
    assert got == {("acmeCA", "acme", "CA"), ("acmeUSA", "acme", "USA"), ("boltusa", "boltusa", "OTHER"),
                   ("AFRICA", "AFRI", "CA")}


def test_casefold_hierarchy_counts_lower_case_suffixes(st):
    got = {r.company: (r.entity, r.region) for r in HI.company_hierarchy(st, case_sensitive=False).collect()}
    assert got["boltusa"] == ("bolt", "USA")
    assert got["acmeUSA"] == ("acme", "USA")


def test_rollup_drops_unknown_customers(st):
    rollup = S.sales_rollup(st)
    rows = rollup.collect()
    assert len(rows) == 8
    assert sum(r.line_revenue for r in rows if r.line_revenue is not None) == Decimal("350")


def test_fact_keeps_unknown_customers_and_parts(fact):
    rows = fact.collect()
    assert len(rows) == 9
    assert sum(r.line_revenue for r in rows if r.line_revenue is not None) == Decimal("395")
    assert sum(1 for r in rows if r.salesrepcode == "UNMAPPED") == 2
    assert {r.partnum for r in rows} >= {"P9"}
    assert "01" not in {r.ordernum for r in rows}
    assert "rep9" in {r.salesrepcode for r in rows}


def test_dimensions(st):
    assert S.dim_customer(st.customer).count() == 4
    assert S.dim_product(st.item).count() == 3
    reps = S.dim_salesrep(st.salesrep).collect()
    assert len(reps) == 4
    rep4 = [r for r in reps if r.salesrepcode == "rep4"][0]
    assert rep4.entity is None and rep4.region is None
    assert {r.salesrep_name for r in reps} >= {"UNMAPPED"}
    assert {r.salesrepcode for r in reps} >= {"UNMAPPED"}


def test_revenue_reports_in_order(st):
    rollup = S.sales_rollup(st)
    assert [tuple(r) for r in R.revenue_by_entity(rollup).collect()] == [("boltusa", None), ("acme", Decimal("350"))]
    assert [tuple(r) for r in R.revenue_by_region(rollup).collect()] == [
        ("OTHER", None), ("USA", Decimal("200")), ("CA", Decimal("150"))]
    assert [tuple(r) for r in R.revenue_by_company(rollup).collect()] == [
        ("boltusa", None), ("acmeUSA", Decimal("200")), ("acmeCA", Decimal("150"))]
    assert [tuple(r) for r in R.revenue_by_salesrep(rollup).collect()] == [
        (None, "rep9", "boltusa", None), (None, "rep1", "acmeUSA", Decimal("200")),
        ("Rep One", "rep1", "acmeCA", Decimal("100")), (None, None, "acmeCA", Decimal("50"))]


def test_zero_revenue_count_and_noop_repair(fact):
    assert RP.zero_revenue_count(fact).first()[0] == 2
    assert sorted(map(tuple, RP.repair_line_revenue(fact).collect())) == sorted(map(tuple, fact.collect()))


def test_avg_unit_cost(fact):
    got = as_map(M.avg_unit_cost(fact), "company", "avg_unit_cost")
    assert got.keys() == {"acmeCA", "acmeUSA"}
    assert got["acmeCA"] == pytest.approx(16.666667, abs=1e-6)
    assert got["acmeUSA"] == pytest.approx(50.0)


def test_order_caps_count(fact):
    assert V.order_caps(fact).count() == 6


MONTH_CASES = {
    ("acmeCA", dt.date(2024, 1, 1)): dict(T=150, G1=-20, G2=-13.333333, G3=-53.333333, G5=-13.333333, V2="60.000"),
    ("acmeCA", dt.date(2024, 2, 1)): dict(T=45, G1=33.333333, G2=33.333333, G3=33.333333, G5=33.333333, V2="33.333"),
    ("acmeUSA", dt.date(2024, 1, 1)): dict(T=200, G1=-50, G2=-50, G3=-50, G5=25, V2="25.000"),
    ("acmeUSA", dt.date(2024, 12, 1)): dict(T=0, G1=None, G2=None, G3=None, G5=None, V2=None),
    ("boltusa", dt.date(2024, 3, 1)): dict(T=None, G1=None, G2=None, G3=None, G5=None, V2=None),
}


def _check(df, col, key):
    got = {(r.company, r.revenue_month): r[col] for r in df.collect()}
    assert set(got) == set(MONTH_CASES)
    for k, exp in MONTH_CASES.items():
        want = exp[key]
        if want is None:
            assert got[k] is None, (k, col, got[k])
        else:
            assert got[k] == pytest.approx(want, abs=1e-6), (k, col, got[k])


def test_margin_variants(fact):
    _check(M.gm_raw_cogs(fact), "gm_percentage", "G1")
    _check(M.gm_zero_revenue_no_cogs(fact), "gm_percentage", "G2")
    _check(M.gm_actual_vs_adjusted(fact), "actual_gm_percentage", "G3")
    _check(M.gm_raw_cogs_check(fact), "gm_percentage", "G3")
    _check(M.gm_imputed_cogs(fact), "gm_percentage", "G5")
    adjusted = {(r.company, r.revenue_month): r.adjusted_gm_percentage
                for r in M.gm_actual_vs_adjusted(fact).collect()}
    assert adjusted[("acmeCA", dt.date(2024, 1, 1))] == pytest.approx(19.0)
    assert adjusted[("acmeUSA", dt.date(2024, 12, 1))] is None
    for r in M.gm_proxy_cost(fact).collect():
        assert r.gm_percentage in (None, 0.0)
    for r in M.gm_residual(fact).collect():
        assert r.gross_margin in (None, Decimal(0))


def test_order_capped_margin_rounded(fact):
    got = {(r.company, r.revenue_month): r.gm_percentage for r in V.gm_order_capped(V.order_caps(fact)).collect()}
    assert got[("acmeCA", "2024-01")] == Decimal("60.000")
    assert got[("acmeCA", "2024-02")] == Decimal("33.333")
    assert got[("acmeUSA", "2024-01")] == Decimal("25.000")
    assert got[("acmeUSA", "2024-12")] is None
    assert got[("boltusa", "2024-03")] is None


def test_validation_order_shares_last_rank(fact):
    order = [(r.company, r.revenue_month) for r in V.validation_view(fact, ["boltusa"]).collect()]
    assert order == [("boltusa", "2024-03"), ("acmeCA", "2024-01"), ("acmeUSA", "2024-01"),
                     ("acmeCA", "2024-02"), ("acmeUSA", "2024-12")]


def test_duplicate_rep_multiplies_fact_rows(spark):
    st = FX.staging(spark, salesrep=FX.SALESREP + [("acmeCA", "rep1", "Rep One again")])
    rows = S.fct_sales_transaction(st).collect()
    assert len(rows) == 12
    assert sum(r.line_revenue for r in rows if r.line_revenue is not None) == Decimal("495")


def test_null_cost_gives_null_margin(spark):
    header = [h if h[:2] != ("acmeCA", "3") else ("acmeCA", "3", "99", "2024-02-01", None) for h in FX.HEADER]
    fact = S.fct_sales_transaction(FX.staging(spark, header=header))
    g1 = {(r.company, r.revenue_month): r.gm_percentage for r in M.gm_raw_cogs(fact).collect()}
    assert g1[("acmeCA", dt.date(2024, 2, 1))] is None
    v2 = {(r.company, r.revenue_month): r.gm_percentage for r in V.gm_order_capped(V.order_caps(fact)).collect()}
    assert v2[("acmeCA", "2024-02")] is None


def test_null_date_is_its_own_month(spark):
    header = [h if h[:2] != ("acmeCA", "3") else ("acmeCA", "3", "99", None, "30") for h in FX.HEADER]
    fact = S.fct_sales_transaction(FX.staging(spark, header=header))
    rows = M.gm_raw_cogs(fact).where("company = 'acmeCA'").collect()
    assert rows[-1].revenue_month is None and rows[-1].total_revenue == Decimal("45")


def test_stale_fact_repair(spark, fact):
    from pyspark.sql import functions as F
    stale = fact.withColumn("line_revenue", F.when(
        (F.col("company") == "acmeCA") & (F.col("ordernum") == "1") & (F.col("orderline") == "1"),
        F.lit(0).cast("decimal(24,8)")).otherwise(F.col("line_revenue")))
    assert RP.zero_revenue_count(stale).first()[0] == 3
    fixed = RP.repair_line_revenue(stale).where("company='acmeCA' and ordernum='1' and orderline='1'").first()
    assert fixed.line_revenue == Decimal("42")


def test_exact_rounding_half_away_from_zero(spark):
    header = [("solo", "1", "1", "2024-05-05", "87654500.4")]
    line = [("solo", "1", "1", "P", "100000000", "1")]
    customer = [("solo", "1", "S1", "Solo", "r")]
    fact = S.fct_sales_transaction(FX.staging(spark, header=header, line=line, customer=customer,
                                              salesrep=[], item=[]))
    row = V.gm_order_capped(V.order_caps(fact)).first()
    assert row.gm_percentage == Decimal("12.345")


def test_malformed_amount_raises(spark):
    line = [("acmeCA", "1", "1", "P1", "abc", "1")]
    fact = S.fct_sales_transaction(FX.staging(spark, line=line))
    with pytest.raises(Exception):
        fact.collect()


def test_source_reconciliation_exposes_drops(st, fact):
    rec = V.source_reconciliation(S.priced_lines(st.line), fact, S.sales_rollup(st)).collect()
    by_stage = {}
    for r in rec:
        c, rev = by_stage.get(r.stage, (0, Decimal(0)))
        by_stage[r.stage] = (c + r.row_count, rev + (r.revenue or 0))
    assert by_stage["source"] == (10, Decimal("402"))
    assert by_stage["fact"] == (9, Decimal("395"))
    assert by_stage["rollup"] == (8, Decimal("350"))


def test_fact_and_rollup_from_one_join_equal_the_separate_builds(st):
    fact, rollup = S.fact_and_rollup(st)
    assert sorted(map(tuple, fact.collect())) == sorted(map(tuple, S.fct_sales_transaction(st).collect()))
    assert sorted(map(tuple, rollup.collect())) == sorted(map(tuple, S.sales_rollup(st).collect()))
    assert fact.columns == S.fct_sales_transaction(st).columns
    assert rollup.columns == S.sales_rollup(st).columns


def test_reconciliation_from_one_join_equals_the_three_frame_form(st):
    fact, rollup = S.fct_sales_transaction(st), S.sales_rollup(st)
    want = V.source_reconciliation(S.priced_lines(st.line), fact, rollup)
    stats = V.stage_totals(S.priced_lines(st.line), "source").unionByName(
        V.fact_and_rollup_totals(S.lines_with_orders(st)))
    got = V.reconcile_stage_totals(stats)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_month_over_month_matches_brute_force(fact):
    monthly = V.gm_order_capped(V.order_caps(fact))
    rows = {(r.company, r.revenue_month): r for r in monthly.collect()}

    def previous(label):
        if label is None:
            return None
        y, m = map(int, label.split("-"))
        return f"{y - 1}-12" if m == 1 else f"{y}-{m - 1:02d}"

    got = V.gm_month_over_month(monthly).collect()
    assert len(got) == len(rows)
    for r in got:
        p = rows.get((r.company, previous(r.revenue_month)))
        assert r.prev_total_revenue == (p.total_revenue if p else None)
        assert r.prev_gm_percentage == (p.gm_percentage if p else None)
        want_change = r.total_revenue - p.total_revenue if p and p.total_revenue is not None and r.total_revenue is not None else None
        assert r.revenue_change == want_change
