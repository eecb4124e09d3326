"""Names and defaults shared by the whole library."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql.types import DecimalType

# Staging table names as delivered by the load job.
LINE = "order_line"
HEADER = "order_header"
CUSTOMER = "customer_account"
SALESREP = "sales_rep"
ITEM = "product_item"
REPORTED_MARGIN = "reported_margin"
LANDING_LINE = "landing_line"
JOB_LOGS = "etl_job_logs"
ERROR_LOGS = "etl_error_logs"

STAGING_TABLES = (LINE, HEADER, CUSTOMER, SALESREP, ITEM)

# Intended business key of each staging table; every key is scoped by company.
STAGING_KEYS = {
    HEADER: ("company", "ordernum"),
    LINE: ("company", "ordernum", "orderline"),
    CUSTOMER: ("company", "custnum"),
    SALESREP: ("company", "salesrepcode"),
    ITEM: ("company", "partnum"),
}

# Name suffixes that mark a company's region, tested in this order.
REGION_SUFFIXES = ("USA", "CA")
OTHER_REGION = "OTHER"

# Placeholder for a missing sales-rep code, rep name or product category.
UNMAPPED = "UNMAPPED"

# Cost share assumed by the adjusted margin.
DEFAULT_COST_RATIO = Decimal("0.81")

# Company priority of the validation view; unlisted companies share the last rank.
DEFAULT_COMPANY_ORDER = ("nordaCA", "ferroususa", "keltonUSA", "brio")

# Load job settings.
DEFAULT_DELIMITER = "|"
MAX_FIELD_LENGTH = 1000
DEFAULT_JOB_NAME = "ingest_generic"

# Decimal policy: inputs are rounded half away from zero to four places;
# a line's revenue keeps the exact product of its two factors.
PRICE = DecimalType(18, 4)
QTY = DecimalType(14, 4)
REVENUE = DecimalType(24, 8)
TOTAL = DecimalType(38, 8)
# Operands of exact percentage division: wide enough for any monthly sum and
# narrow enough that Spark keeps eight places in the quotient.
RATIO_OPERAND = DecimalType(30, 8)
PERCENT_3 = DecimalType(32, 3)
UNIT = DecimalType(38, 12)

# Largest dimension Spark may broadcast to every task.
MAX_BROADCAST_ROWS = 200_000
