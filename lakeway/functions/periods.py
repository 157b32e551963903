"""Calendar periods as plain range predicates that can be pushed down to the Parquet scan."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def contains(self, column: str) -> Column:
        """Check whether the date in ``column`` falls within the period."""
        return (col(column) >= self.start) & (col(column) < self.end)


def months(year: int, month: int, count: int = 1) -> Period:
    """Return a period of ``count`` calendar months, starting with the given month."""
    end_year, end_month = divmod(year * 12 + month - 1 + count, 12)
    return Period(date(year, month, 1), date(end_year, end_month + 1, 1))


def quarter(year: int, quarter_number: int) -> Period:
    """Return the period for the given quarter (1 to 4) of a year."""
    return months(year, 3 * quarter_number - 2, 3)


def years(first_year: int, last_year: int | None = None) -> Period:
    """Return the period for a single year, or for ``first_year`` to ``last_year`` inclusive."""
    return Period(date(first_year, 1, 1), date((last_year or first_year) + 1, 1, 1))
