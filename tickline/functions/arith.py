"""Null-safe arithmetic shared by the measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div(numerator: Column, denominator: Column) -> Column:
    """``numerator ÷ denominator``; NULL when the divisor is 0 or NULL (never an error)."""
    return F.try_divide(numerator, denominator)


def pct(numerator: Column, denominator: Column) -> Column:
    """``numerator ÷ denominator × 100``, NULL on a 0 or NULL divisor."""
    return div(numerator, denominator) * F.lit(100.0)


def change_pct(first: Column, last: Column) -> Column:
    """Percentage change from ``first`` to ``last``."""
    return pct(last - first, first)


def direction(first: Column, last: Column, up: str = "Up", down: str = "Down",
              flat: str = "Flat") -> Column:
    """Label by the sign of ``last - first``; ``flat`` when equal or unknown."""
    return F.when(last > first, F.lit(up)).when(last < first, F.lit(down)).otherwise(F.lit(flat))
