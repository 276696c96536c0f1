"""Decoding of monthly activity bitmasks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.dates import day_bit, shift_right


def mask_dates(mask: Column, month: Column) -> Column:
    """Ascending dates of ``month`` whose bit ``day - 1`` is set in ``mask``."""
    days = F.sequence(month, F.last_day(month))
    return F.filter(days, lambda d: shift_right(mask, F.dayofmonth(d) - 1).bitwiseAND(F.lit(1)) == 1)


def mask_of_dates(dates: Column, month: Column) -> Column:
    """OR of ``day_bit`` over the elements of ``dates`` that fall in ``month``."""
    in_month = F.filter(dates, lambda d: F.trunc(d, "month") == month)
    return F.aggregate(
        in_month,
        F.lit(0).cast("long"),
        lambda acc, d: acc.bitwiseOR(day_bit(d)),
    )
