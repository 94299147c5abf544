"""Date helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def purchase_date(col: str = "order_purchase_timestamp") -> Column:
    """Calendar date of a timestamp without zone."""
    return F.to_date(F.col(col))


def day_string(col: str = "order_purchase_timestamp") -> Column:
    return F.date_format(F.col(col), "yyyy-MM-dd")


def month_string(col: str = "order_purchase_timestamp") -> Column:
    return F.date_format(F.col(col), "yyyy-MM")


def quarter_label(month_col: Column) -> Column:
    """``Q1`` for months 1-3, ``Q2`` for 4-6, ``Q3`` for 7-9 and ``Q4`` for 10-12."""
    return F.concat(F.lit("Q"), F.ceil(month_col / F.lit(3)).cast("int").cast("string"))


def days_between(end: str, start: str) -> Column:
    """Whole calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(F.col(end)), F.to_date(F.col(start)))
