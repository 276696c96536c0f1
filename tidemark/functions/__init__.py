"""Column expressions shared by the operators."""

from tidemark.functions.classes import QUALITY_CLASSES, quality_class
from tidemark.functions.dates import day_bit, days_in_month, month_start, month_days
from tidemark.functions.bits import mask_dates

__all__ = [
    "QUALITY_CLASSES",
    "quality_class",
    "day_bit",
    "days_in_month",
    "month_start",
    "month_days",
    "mask_dates",
]
