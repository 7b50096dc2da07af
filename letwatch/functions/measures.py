"""Percentages, changes and growth rates that return null instead of failing when undefined."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`. Divide last so equal ratios give equal doubles."""
    return F.try_divide(100.0 * part, total)


def percent_change(before: Column, after: Column) -> Column:
    return (F.try_divide(after, before) - 1) * 100


def annual_growth_pct(before: Column, after: Column, start: date, end: date) -> Column:
    """Return the compound annual growth rate; null if `before` is zero or a value is negative."""
    years = end.year - start.year + (end.month - start.month) / 12
    return F.when(
        (before > 0) & (after >= 0), (F.pow(after / before, 1 / years) - 1) * 100
    )


def value_on_date(value_column: str, date_column: str, target_date: date) -> Column:
    """Return an aggregate expression that selects each group's `value_column` on `target_date`."""
    return F.max(F.when(F.col(date_column) == target_date, F.col(value_column)))
