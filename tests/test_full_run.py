"""The run from delivered files to monthly margins, on small files made up for the test."""

from __future__ import annotations

from decimal import Decimal

from salesmart.plans import warehouse as W
from salesmart.plans.full_run import files_to_margin
from salesmart.plans.storage import Warehouse
from salesmart.sources.staging import SCHEMAS

FILES = {
    "header_202401.csv": "company|ordernum|custnum|orderdate|cogs\nacmeCA|1|10|2024-01-05|60\n",
    "header_202402.csv": "ordernum|company|custnum|orderdate|cogs\n2|acmeCA||2024-02-05|\n",
    "line_202401.csv": 'company|ordernum|orderline|partnum|price|orderqty\nacmeCA|1|1|"P|1"|50|2\nacmeCA|1|2|P2|20|1\nacmeCA|2|1|P2|7|1\n',
    "line_202402.csv": "company|ordernum|orderline|partnum|price|orderqty\nacmeCA|1|3|broken\n",
    "customer_202401.csv": "company|custnum|custid|name\nacmeCA|10|C|Shop\n",
}


def test_files_become_monthly_margins(spark, tmp_path):
    delivered = tmp_path / "delivered"
    delivered.mkdir()
    for name, text in FILES.items():
        (delivered / name).write_text(text)
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    reported = spark.createDataFrame([("acmeCA", "2024-01", Decimal(120), Decimal(50)), ("acmeCA", "2024-02", Decimal(8), None)], SCHEMAS["reported_margin"])
    for run in (1, 2):  # a repeated run gives the same tables
        got = [tuple(r) for r in files_to_margin(spark, wh, str(delivered), reported).collect()]
        assert got == [("acmeCA", "2024-01", Decimal(120), Decimal(50)), ("acmeCA", "2024-02", Decimal(7), None)]
        assert {r.revenue_month: r.status for r in wh.read(W.VALIDATION_DIFF).collect()} == {"2024-01": "match", "2024-02": "mismatch"}
        assert {(r.partnum, r.custnum) for r in wh.read(W.FACT).collect()} == {("P|1", "10"), ("P2", "10"), ("P2", None)}
        assert [(r.customer_name, r.salesrepcode) for r in wh.read(W.DIM_CUSTOMER).collect()] == [("Shop", "UNMAPPED")]
        assert wh.read(W.DIM_PRODUCT).count() == 0
        assert wh.read("etl_error_logs").count() == run
