"""Order-date handling: staged dates are ISO text and are cast strictly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"


def order_date(c: Column | str = "orderdate", fmt: str = DATE_FORMAT) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.to_date(col, fmt)


def month_start(c: Column | str = "orderdate", fmt: str = DATE_FORMAT) -> Column:
    """First day of the calendar month of a text date; NULL stays NULL."""
    return F.trunc(order_date(c, fmt), "month")


def month_label(c: Column | str = "orderdate", fmt: str = DATE_FORMAT) -> Column:
    """'yyyy-MM' text of a text date; NULL stays NULL."""
    return F.date_format(order_date(c, fmt), "yyyy-MM")
