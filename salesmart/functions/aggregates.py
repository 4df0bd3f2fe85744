"""Aggregate expressions with the report semantics.

Each value is split into a decimal part, summed exactly, and the remainder that
the decimal cannot hold, summed as double. Values with up to ten decimals have
no remainder, so their total does not depend on how rows are split across tasks,
and smaller digits still count.
A sum of nothing is 0; a mean is the plain mean of non-null values and stays
null when there are none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_TYPE = "decimal(28,10)"


def exact_part(c: Column) -> Column:
    """The value as far as the decimal holds it."""
    return F.when(c.isNotNull(), F.coalesce(c.cast("double").try_cast(EXACT_TYPE), F.lit(0).cast(EXACT_TYPE)))


def exact_rest(c: Column) -> Column:
    """What ``exact_part`` leaves."""
    return c.cast("double") - exact_part(c).cast("double")


def exact_sum(c: Column) -> Column:
    """Sum of the non-null values (null when there are none)."""
    return F.sum(exact_part(c)).cast("double") + F.sum(exact_rest(c))


def joined_sum(name: str) -> Column:
    """``exact_sum`` from stored sums of both parts, ``<name>_part`` and ``<name>_rest``."""
    return F.sum(f"{name}_part").cast("double") + F.sum(f"{name}_rest")


def joined_total(name: str) -> Column:
    """``joined_sum``; 0 when there are no values."""
    return F.coalesce(joined_sum(name), F.lit(0.0))


def total(c: Column) -> Column:
    """Sum of the non-null values; 0 when there are none."""
    return F.coalesce(exact_sum(c), F.lit(0.0))


def mean(c: Column) -> Column:
    """Plain mean of the non-null values; null when there are none."""
    return F.try_divide(exact_sum(c), F.count(c))
