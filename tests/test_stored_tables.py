"""Stored tables survive writes that fail, and merges end the same however their batches arrive."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from salesmart.operators import merge as MG
from salesmart.plans.buckets import BucketedTable
from salesmart.plans.storage import Warehouse
from salesmart.plans.warehouse import merge_stored
from salesmart.sources.staging import SCHEMAS


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def failing(frame, column):
    """The frame with a column that can't be computed."""
    return frame.withColumn(column, F.raise_error(F.lit("stopped")).cast("string"))


def test_a_failed_write_leaves_the_table_as_it_was(spark, wh):
    assert not wh.exists("t")
    with pytest.raises(Exception, match="stopped"):
        wh.publish(failing(spark.range(3), "x"), "t")
    assert not wh.exists("t")
    assert wh.publish(spark.range(3), "t") == 3
    with pytest.raises(Exception, match="stopped"):
        wh.publish(failing(spark.range(5), "x"), "t")
    assert wh.read("t").count() == 3
    assert wh.publish(wh.read("t").where("id > 0"), "t") == 2
    assert sorted(r.id for r in wh.read("t").collect()) == [1, 2]


def test_a_table_without_versions_survives_its_first_one(spark, wh):
    wh.overwrite(spark.range(3), "t")
    with pytest.raises(Exception, match="stopped"):
        wh.publish(failing(spark.range(5), "x"), "t")
    assert wh.exists("t") and wh.read("t").count() == 3
    wh.publish(spark.range(5), "t")
    assert wh.read("t").count() == 5


def header(ordernum, custnum, cogs, day):
    return ("acme", ordernum, custnum, "2024-01-05", cogs, dt.datetime(2024, 2, day))


BATCHES = [
    [header("1", "10", "5", 1), header("2", "10", None, 1), header(None, "10", "5", 1)],
    [header("1", "10", "7", 3), header("3", "11", "1", 2)],
    [header("1", "10", "6", 2), header("2", "10", "4", 1), header("3", "11", "1", 2)],
]
CURRENT = {header("1", "10", "7", 3), header("2", "10", "4", 1), header("3", "11", "1", 2)}


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_merge_in_any_order_with_a_stop_and_a_repeat(spark, wh, order):
    for i in order:
        batch = spark.createDataFrame(BATCHES[i], SCHEMAS["order_header"])
        with pytest.raises(Exception, match="stopped"):
            merge_stored(wh, batch, "orders", MG.HEADER_KEY, lambda rows: failing(MG.upsert_order_headers(rows), "cogs"))
        merge_stored(wh, batch, "orders", MG.HEADER_KEY, MG.upsert_order_headers)
    again = spark.createDataFrame(BATCHES[order[0]], SCHEMAS["order_header"])
    rows = merge_stored(wh, again, "orders", MG.HEADER_KEY, MG.upsert_order_headers).collect()
    assert len(rows) == 3 and {tuple(r) for r in rows} == CURRENT


def test_a_small_batch_leaves_other_buckets_untouched(spark, wh):
    rows = [header(str(i), "10", "5", 1) for i in range(200)]
    merge_stored(wh, spark.createDataFrame(rows, SCHEMAS["order_header"]), "orders", MG.HEADER_KEY, MG.upsert_order_headers)
    before = BucketedTable.current(wh, "orders", MG.HEADER_KEY).paths
    changed, new = header("7", "12", "9", 2), header("new", "10", "5", 1)
    got = merge_stored(wh, spark.createDataFrame([changed, header(None, "1", "1", 3)], SCHEMAS["order_header"]), "orders", MG.HEADER_KEY, MG.upsert_order_headers)
    after = BucketedTable.current(wh, "orders", MG.HEADER_KEY).paths
    assert {tuple(r) for r in got.collect()} == {*rows[:7], changed, *rows[8:]}
    assert len(before) > 10 and before.keys() == after.keys() and sum(before[b] != after[b] for b in before) == 1
    got = merge_stored(wh, spark.createDataFrame([new], SCHEMAS["order_header"]), "orders", MG.HEADER_KEY, MG.upsert_order_headers)
    assert got.count() == 201
