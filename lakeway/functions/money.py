"""Exact monetary arithmetic. Sums stay decimal; only means and ratios are cast to double, as the last step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, try_divide


def revenue() -> Column:
    """Return a line item's discounted price."""
    return expr("l_extendedprice * (1 - l_discount)")


def exact_sum(amount: Column | str, scale: int = 2) -> Column:
    """Sum at full decimal precision, returning null if there are no non-null values."""
    return F.sum(amount).cast(f"decimal(38,{scale})")


def total_revenue() -> Column:
    """Return the exact total revenue of a group of line items."""
    return exact_sum(revenue(), 4)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimal division keeps as few as six places. Division by zero returns null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(amount: Column | str) -> Column:
    """Compute the mean from an exact sum, so that the result does not depend on row order."""
    return ratio(F.sum(amount), count(amount))
