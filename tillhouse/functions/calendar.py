"""Helpers for integer date keys (YYYYMMDD) and the date range of the reporting calendar.

The column functions accept a column name or any SQL expression.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_DAY = date(2018, 1, 1)
LAST_DAY = date(2027, 12, 31)


def to_date_key(day: date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def date_key(date_expr: str) -> Column:
    return F.expr(
        f"year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr})"
    )


def year_from_key(key: str) -> Column:
    return F.expr(f"int({key} div 10000)")


def month_from_key(key: str) -> Column:
    return F.expr(f"int({key} div 100 % 100)")


def date_from_key(key: str) -> Column:
    return F.make_date(year_from_key(key), month_from_key(key), F.expr(f"{key} % 100"))


def in_calendar(key: str) -> Column:
    """Check whether a valid date key is in the date dimension. Unlike a join, this allows predicate pushdown."""
    return F.expr(
        f"{key} >= {to_date_key(FIRST_DAY)} AND {key} <= {to_date_key(LAST_DAY)}"
    )


def month_start(date_or_timestamp: str) -> Column:
    return F.expr(f"trunc(date({date_or_timestamp}), 'month')")
