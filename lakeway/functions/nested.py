"""Expressions for array columns and nested rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_size, lit, nullif, struct, to_json, trim


def list_length(column: str) -> Column:
    """Return the array size including null elements, or null if the array is empty or null."""
    return nullif(array_size(column), lit(0))


def row_json(pretty: bool = False) -> Column:
    """Serialize the whole row as JSON, keeping null fields at every depth and encoding binary values as Base64."""
    return trim(
        to_json(
            struct("*"), {"ignoreNullFields": "false", "pretty": str(pretty).lower()}
        )
    )
