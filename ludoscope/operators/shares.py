"""Sums and percentage shares with the reports' null rules.

Sums ignore nulls and are null when no value is non-null (Spark's ``sum``).
A share is 100 x part / whole, null when the whole is null or zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_sum(c: Column | str) -> Column:
    """Sum of values with 2 decimals, added exactly and returned as double."""
    x = F.col(c) if isinstance(c, str) else c
    return F.sum(x.cast("decimal(20,6)")).cast("double")


def pct(part: Column, whole: Column) -> Column:
    """100 x part / whole; null when whole is null or 0."""
    return F.when(whole != 0, part * 100.0 / whole)
