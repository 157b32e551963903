"""Consecutive row numbers in a global sort order, without shuffling all rows into a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, get, lit, monotonically_increasing_id

from lakeway.functions.curve import hilbert_index
from lakeway.workspace import MaterializedResult, checkpoint

# monotonically_increasing_id() is documented to store the partition ID above 33 bits of row position.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 1
) -> MaterializedResult:
    """Sort by ``order_by`` and add the bigint row number ``output_col``, starting at ``first``.

    The numbering is deterministic if ``order_by`` has no ties. Rows are range-partitioned, and each
    partition's positions are offset by the number of preceding rows. Only one count per partition is collected.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        output_col, monotonically_increasing_id()
    )
    partition_id_sql = f"int(shiftright(`{output_col}`, {_POSITION_BITS}))"
    # Range boundaries are sampled, so checkpoint to fix them before counting the rows per partition.
    materialized = checkpoint(
        sorted_df, last_partition=expr(f"max({partition_id_sql})")
    )

    last_partition = materialized.metrics["last_partition"] or 0
    row_counts = (
        dict(materialized.frame.groupBy(expr(partition_id_sql)).count().collect())
        if last_partition
        else {}
    )
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(last_partition)), initial=first
        )
    )
    offset = get(
        from_json(lit(json.dumps(offsets)), "array<bigint>"), expr(partition_id_sql)
    )
    row_number = offset + expr(f"`{output_col}` & {2**_POSITION_BITS - 1}")
    return replace(
        materialized, frame=materialized.frame.withColumn(output_col, row_number)
    )


def number_along_curve(
    points: DataFrame,
    tie_breakers: Sequence[str],
    output_col: str,
    first: int = 1,
    point_col: str = "geometry",
) -> MaterializedResult:
    """Number rows in Hilbert curve order of ``point_col``, which preserves spatial locality."""
    indexed = points.withColumn(
        "_place", expr(hilbert_index(f"{point_col}.x", f"{point_col}.y"))
    )
    numbered = number_rows(
        indexed,
        ["_place", f"{point_col}.x", f"{point_col}.y", *tie_breakers],
        output_col,
        first,
    )
    return replace(numbered, frame=numbered.frame.drop("_place"))
