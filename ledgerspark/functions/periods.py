"""Calendar spines and period arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value) -> Column:
    """A date literal from a ``date`` or ``yyyy-MM-dd`` string."""
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.to_date(F.lit(value))


def as_timestamp(value) -> Column:
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.to_timestamp(F.lit(value))


def month_spine(spark: SparkSession, first_month, last_month, name: str = "month") -> DataFrame:
    """One row per month start from ``first_month`` to ``last_month``."""
    return spark.range(1).select(F.explode(F.sequence(
        F.trunc(as_date(first_month), "month"), F.trunc(as_date(last_month), "month"),
        F.expr("interval 1 month"))).alias(name))


def months_back(spark: SparkSession, as_of, count: int, name: str = "month") -> DataFrame:
    """The month of ``as_of`` and the ``count - 1`` months before it."""
    last = F.trunc(as_date(as_of), "month")
    return spark.range(1).select(F.explode(F.sequence(
        F.add_months(last, -(count - 1)), last, F.expr("interval 1 month"))).alias(name))


def is_weekday(day: Column) -> Column:
    """Monday to Friday (dayofweek: 1 = Sunday, 7 = Saturday)."""
    return ~F.dayofweek(day).isin(1, 7)


def shift_range(date_from, date_to, k: int, unit: str) -> tuple[dt.date, dt.date]:
    """``[date_from, date_to]`` moved back ``k`` units (month, quarter or
    year); the end is clamped to the month's last day when the original
    end was a month end."""
    months = {"month": 1, "quarter": 3, "year": 12}[unit] * k
    d0, d1 = _d(date_from), _d(date_to)
    start = _add_months(d0, -months)
    end = _add_months(d1, -months)
    if _is_month_end(d1):
        end = _month_end(end)
    return start, end


def _d(v):
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    y, m = d.year + y, m + 1
    return dt.date(y, m, min(d.day, _month_end(dt.date(y, m, 1)).day))


def _month_end(d: dt.date) -> dt.date:
    nxt = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def _is_month_end(d: dt.date) -> bool:
    return _month_end(d) == d
