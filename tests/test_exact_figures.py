"""Figures at the edge of their precision, and unusual texts, worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions import amounts as A
from salesmart.operators import revenue, validation
from salesmart.plans import runs


def one(spark, column):
    return spark.range(1).select(column.alias("x")).first()["x"]


def dec(text: str):
    return F.lit(Decimal(text)).cast("decimal(38,8)")


def test_percentage_is_rounded_once(spark):
    # (1,000,000,000 - 876,545,000.04) / 1,000,000,000 is 12.345499996 %.
    assert one(spark, A.pct_rounded(dec("123454999.96"), dec("1000000000"))) == Decimal("12.345")
    assert one(spark, A.pct_rounded(dec("-0.0005"), dec("1"))) == Decimal("-0.050")
    assert one(spark, A.pct_rounded(dec("-0.000005"), dec("1"))) == Decimal("-0.001")
    assert one(spark, A.pct_rounded(dec("1"), dec("0"))) is None


def test_adjusted_margin_is_exactly_nineteen(spark):
    assert one(spark, A.pct_exact(F.lit(Decimal("0.0627")), dec("0.33"))) == 19.0


def test_a_difference_in_the_last_place_is_a_mismatch(spark):
    schema = "company string, revenue_month string, total_revenue decimal(38,8), gm_percentage decimal(32,3)"
    here = spark.createDataFrame([("a", "2024-01", Decimal("1.00000001"), None)], schema)
    there = spark.createDataFrame([("a", "2024-01", Decimal("1"), None)], schema)
    assert validation.validation_diff(here, there).first()["status"] == "mismatch"


def test_an_empty_customer_number_counts(spark):
    rows = spark.createDataFrame([("a", "", "2024-01-02"), ("a", "x", "2024-01-03")], "company string, custnum string, orderdate string")
    assert revenue.approx_distinct_customers_monthly(rows).first()["approx_customers"] == 2


def test_stream_goes_on_where_it_ended(spark, data_dir, tmp_path):
    """The lines lie in a folder of part files; a late part is counted once, and so are the others."""
    source = f"{data_dir}/sf0.001"
    folder = str(tmp_path)
    lines = spark.read.parquet(f"{source}/order_line.parquet")
    spark.read.parquet(f"{source}/order_header.parquet").write.parquet(f"{folder}/order_header.parquet")
    lines.where("orderline = 1").write.parquet(f"{folder}/order_line.parquet")
    runs.streaming_monthly_revenue(spark, folder).collect()
    lines.where("orderline <> 1 or orderline is null").write.mode("append").parquet(f"{folder}/order_line.parquet")
    resumed = {tuple(r) for r in runs.streaming_monthly_revenue(spark, folder).collect()}
    assert resumed == {tuple(r) for r in runs.streaming_monthly_revenue(spark, source).collect()}
