"""Calendar helpers on date columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    """A ``datetime.date`` from a date or an ISO 'YYYY-MM-DD' string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))



def month_start(d: Column) -> Column:
    """First day of the month of ``d`` as a date."""
    return F.trunc(d, "month")


def days_in_month(d: Column) -> Column:
    """Number of days in the month of ``d``."""
    return F.dayofmonth(F.last_day(d))


def month_days(start: Column, through: Column) -> Column:
    """Number of days of ``start``'s month up to and including ``through``."""
    return F.least(F.dayofmonth(F.last_day(start)), F.datediff(through, start) + 1)


def shift_left(value: Column, bits: Column) -> Column:
    """``value << bits`` with a column shift count."""
    return F.call_function("shiftleft", value, bits)


def shift_right(value: Column, bits: Column) -> Column:
    """``value >> bits`` with a column shift count."""
    return F.call_function("shiftright", value, bits)


def day_bit(d: Column) -> Column:
    """A bigint with only bit ``day_of_month - 1`` set: day 1 is the lowest bit."""
    return shift_left(F.lit(1).cast("long"), F.dayofmonth(d) - 1)


def _midnight(day: dt.date) -> Column:
    """Midnight of ``day`` as timestamp_ntz, built from text so no time zone applies."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def on_day(ts: str, day) -> Column:
    """``ts`` falls on calendar date ``day``, as a timestamp range Parquet can prune on."""
    day = as_date(day)
    return (F.col(ts) >= _midnight(day)) & (F.col(ts) < _midnight(day + dt.timedelta(days=1)))


def in_days(ts: str, first, last) -> Column:
    """``ts`` falls on a date from ``first`` to ``last`` inclusive, as a prunable range."""
    first, last = as_date(first), as_date(last)
    return (F.col(ts) >= _midnight(first)) & (F.col(ts) < _midnight(last + dt.timedelta(days=1)))
