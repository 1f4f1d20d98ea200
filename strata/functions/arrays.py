"""Extremes of numeric arrays with their positions, as Column expressions.

Spark's ordering puts NaN above every number and skips null elements, and
``array_position`` finds NaN, so both extremes and their first 0-based
positions are computed without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def arg_max(values: Column | str) -> tuple[Column, Column]:
    """(largest element as double, 0-based position of its first occurrence)."""
    a = _col(values)
    hi = F.array_max(a)
    return hi.cast("double"), (F.array_position(a, hi) - 1).cast("int")


def arg_min(values: Column | str) -> tuple[Column, Column]:
    """(smallest element as double, 0-based position of its first occurrence)."""
    a = _col(values)
    lo = F.array_min(a)
    return lo.cast("double"), (F.array_position(a, lo) - 1).cast("int")
