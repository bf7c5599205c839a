"""Salary arithmetic with exact integer semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_half(total: Column) -> Column:
    """floor(total / 2) in exact integer arithmetic (also for negatives).

    An arithmetic right shift by one is floor division by two.
    """
    return F.shiftright(total.cast("long"), 1)


def salary_midpoint(lo: Column, hi: Column) -> Column:
    """floor((minimum + maximum) / 2); null when a bound is null."""
    return floor_half(lo + hi)


def round_half_even(x: Column) -> Column:
    """Round to the nearest integer, halves to even (2500.5 -> 2500)."""
    return F.bround(x, 0).cast("int")


def valid_salary_range(lo: Column, hi: Column) -> Column:
    """Both bounds present and the maximum strictly above the minimum."""
    return lo.isNotNull() & hi.isNotNull() & (hi > lo)
