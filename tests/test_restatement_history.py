"""Monthly figures as they stood at every month end, against a full run on the rows loaded until then. The rows are made up."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from salesmart.operators import restatement, validation
from salesmart.sources.staging import SCHEMAS, read_staging


def figures(line, header):
    rows = validation.gm_order_capped(validation.order_caps(restatement.counted_once(line, header))).collect()
    return {(r.company, r.revenue_month): (r.total_revenue, r.gm_percentage) for r in rows}


def test_every_month_end_equals_a_run_at_that_time(spark):
    rng = random.Random(4)

    def stamp():
        return dt.datetime(2024, rng.randrange(1, 5), rng.choice([1, 1, 15]), rng.choice([0, 0, 9]))

    lines = [("acmeCA", str(rng.randrange(9)), rng.choice(["1", "2", None]), "P", rng.choice(["5", "7", None]), rng.choice(["1", "-2"]), stamp()) for _ in range(50)]
    headers = [("acmeCA", str(rng.randrange(8)), "1", rng.choice(["2024-01-03", "2024-02-03", "2024-03-09", None]), rng.choice(["3", None, "4"]), stamp()) for _ in range(24)]
    line, header = spark.createDataFrame(lines + lines[:5], SCHEMAS["order_line"]), spark.createDataFrame(headers, SCHEMAS["order_header"])
    got = {(r.company, r.revenue_month, r.as_of): tuple(r)[3:] for r in restatement.margin_restatement_history(line, header).collect()}
    want, before = {}, {}
    for month in range(2, 6):
        seen = F.col("etl_insert_date") < F.lit(dt.datetime(2024, month, 1))
        now = figures(line.where(seen), header.where(seen))
        for key in {*before, *now}:
            new, old = now.get(key, (None, None)), before.get(key)
            if new != old:
                want[*key, dt.date(2024, month, 1)] = (*new, (new[0] or 0) - ((old or (0,))[0] or 0))
            before[key] = new
    assert got == want and len(want) > 6


def test_the_latest_figures_are_those_of_a_full_run(spark, data_dir):
    st = read_staging(spark, f"{data_dir}/sf0.001")
    rows = restatement.margin_restatement_history(st.line, st.header).collect()
    latest = {(r.company, r.revenue_month): (r.total_revenue, r.gm_percentage) for r in sorted(rows, key=lambda r: r.as_of)}
    assert latest == figures(st.line, st.header)
