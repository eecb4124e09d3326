"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from salesmart.operators.sql import available, reference_sql
from salesmart.plans import runs
from tests.oracle import compare, duck

NAMES = [n for n in available() if hasattr(runs, n)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, folder, con, name):
    df = getattr(runs, name)(spark, folder)
    only_spark, only_sql = compare(df, con, reference_sql(name))
    assert not only_spark and not only_sql, (
        f"{name}: {sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_sql.values())} only in SQL, e.g. {list(only_sql)[:3]}")
