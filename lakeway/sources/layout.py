"""Physical table layouts. Bucketing and clustering enable data skipping on Parquet files, much like an index."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, expr, spark_partition_id

from lakeway.functions.curve import hilbert_index

TARGET_FILE_BYTES = 256 << 20
MIN_FILE_COUNT = 8
# One task sorts and aggregates a whole bucket, which takes over ten times its Parquet size in memory.
TARGET_BUCKET_BYTES = 16 << 20
# The largest power of two within Spark's default bucket limit.
MAX_BUCKETS = 1 << 16


@dataclass(frozen=True)
class Layout:
    """A pre-write transformation (``arrange``) and the DDL ``clause`` that declares the layout to the catalog."""

    arrange: Callable[[DataFrame], DataFrame]
    clause: str = ""


DEFAULT_LAYOUT = Layout(lambda df: df)


def estimate_file_count(size_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Estimate the number of files for ``size_bytes`` of data, rounded up to a power of two."""
    return max(
        MIN_FILE_COUNT,
        1 << max(0, math.ceil(size_bytes / target_bytes) - 1).bit_length(),
    )


def estimate_bucket_count(size_bytes: int) -> int:
    """Estimate a bucket count so each bucket fits in task memory. Powers of two keep different counts compatible."""
    return min(MAX_BUCKETS, estimate_file_count(size_bytes, TARGET_BUCKET_BYTES))


def bucket_by_key(*columns: str, buckets: int, sorted_by: Sequence[str] = ()) -> Layout:
    """Return a hash-bucketed layout: key lookups read one bucket, and co-bucketed tables join without a shuffle.

    Buckets are sorted by ``sorted_by``, which defaults to the bucket key. Range filters on the sort columns can then
    skip non-matching row groups and pages in every file.
    """
    bucket_sql, sort_sql = (
        ", ".join(f"`{name}`" for name in names)
        for names in (columns, sorted_by or columns)
    )
    clause = (
        f"CLUSTERED BY ({bucket_sql}) SORTED BY ({sort_sql}) INTO {buckets} BUCKETS"
    )
    # Rebalancing uses the bucketing hash, so each bucket is one task and one file unless Spark splits it due to skew.
    return Layout(lambda df: df.hint("rebalance", buckets, *columns), clause)


def cluster_by_range(*columns: str, files: int | None = None) -> Layout:
    """Return a range-clustered layout, so range filters can skip data using Parquet statistics.

    Rows are sorted ascending across and within files, nulls last. If ``files`` is omitted, Spark chooses the
    file count adaptively.
    """
    return Layout(
        lambda df: _range_partition_and_sort(
            df, [asc_nulls_last(name) for name in columns], files
        )
    )


def cluster_by_location(
    x: str = "bbox.xmin", y: str = "bbox.ymin", files: int | None = None
) -> Layout:
    """Return a Hilbert curve layout that co-locates nearby features, so bounding box filters can skip files."""

    def arrange(df: DataFrame) -> DataFrame:
        indexed_df = df.withColumn("_place", expr(hilbert_index(x, y)))
        return _range_partition_and_sort(
            indexed_df, [asc_nulls_last("_place")], files
        ).drop("_place")

    return Layout(arrange)


def _range_partition_and_sort(
    df: DataFrame, sort_keys: list[Column], files: int | None
) -> DataFrame:
    # Salt the range key with the input partition ID, so a skewed value can be split across adjacent files.
    salted_df = df.withColumn("_input", spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(
        *([files] if files else []), *sort_keys, "_input"
    )
    return partitioned_df.sortWithinPartitions(*sort_keys).drop("_input")
