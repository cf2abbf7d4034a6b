"""Calendar days read from loosely formatted date text, and day filters."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_PREFIX = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_day(s: Column) -> Column:
    """Strict day rule: the first 10 characters must read as a 4-digit year,
    a 1- or 2-digit month and a 1- or 2-digit day joined by '-', forming a
    real calendar day; otherwise NULL. No time zone shift is applied, so
    '2026-11-19T22:00:00-05:00' gives 2026-11-19."""
    head = F.substring(s, 1, 10)
    ok = head.rlike(DAY_PREFIX) & (F.substring(head, 1, 4) != F.lit("0000"))
    return F.when(ok, F.try_to_timestamp(head, F.lit("yyyy-M-d")).cast("date"))


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(value).cast("date")


def created_since(df: DataFrame, day_col: str, start) -> DataFrame:
    """Keep rows whose day is on or after ``start`` (inclusive); NULL days drop."""
    return df.filter(F.col(day_col) >= as_date(start))


def created_until(df: DataFrame, day_col: str, as_of, lag_days: int = 1) -> DataFrame:
    """Keep rows whose day is on or before ``as_of - lag_days``; NULL days drop."""
    return df.filter(F.col(day_col) <= F.date_sub(as_date(as_of), lag_days))
