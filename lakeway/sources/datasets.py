"""Publish a set of tables in a fresh namespace: as external Parquet tables, Iceberg snapshots or managed copies.

Each function drops the namespace first, so a rerun overwrites rather than appends. ``parent_folder`` is
the base location for the namespace's managed tables; it defaults to the warehouse.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import SparkSession

from lakeway.parallel import run_concurrently
from lakeway.sources import iceberg
from lakeway.sources.catalog import replace_namespace, replace_table
from lakeway.sources.files import read_parquet, register_parquet, total_bytes
from lakeway.sources.layout import (
    DEFAULT_LAYOUT,
    Layout,
    estimate_bucket_count,
    bucket_by_key,
    cluster_by_range,
)


def publish_parquet(
    spark: SparkSession,
    namespace: str,
    patterns: Mapping[str, str],
    parent_folder: str | None = None,
) -> None:
    """Register one external Parquet table per glob pattern."""
    replace_namespace(spark, namespace, parent_folder)
    run_concurrently(
        spark,
        [
            partial(register_parquet, spark, f"{namespace}.{name}", patterns[name])
            for name in patterns
        ],
    )


def publish_iceberg(
    spark: SparkSession,
    namespace: str,
    metadata_paths: Mapping[str, str],
    parent_folder: str | None = None,
) -> None:
    """Register one table per Iceberg metadata file, pinned to its snapshot, and set the current namespace.

    All tables are validated first, so an unsupported table or missing data file leaves the existing namespace intact.
    """

    def load_state(path: str) -> iceberg.TableState:
        return iceberg.verify_data_files(iceberg.read_state(spark, path))

    states = zip(
        metadata_paths,
        run_concurrently(
            spark, [partial(load_state, path) for path in metadata_paths.values()]
        ),
    )
    replace_namespace(spark, namespace, parent_folder)
    run_concurrently(
        spark,
        [
            partial(iceberg.register_iceberg, spark, namespace, *entry)
            for entry in states
        ],
    )
    spark.catalog.setCurrentDatabase(namespace)


def load_tables(
    spark: SparkSession,
    namespace: str,
    patterns: Mapping[str, str],
    layouts: Mapping[str, Layout],
    parent_folder: str | None = None,
) -> dict[str, int]:
    """Load each pattern's Parquet files into a managed table and return the row count per table.

    All sources are opened first, so a pattern that matches no files leaves the existing namespace intact.
    """
    sources = run_concurrently(
        spark, [partial(read_parquet, spark, pattern) for pattern in patterns.values()]
    )
    replace_namespace(spark, namespace, parent_folder)
    load_jobs = [
        partial(
            replace_table,
            source,
            f"{namespace}.{name}",
            layouts.get(name, DEFAULT_LAYOUT),
        )
        for name, source in zip(patterns, sources)
    ]
    return dict(zip(patterns, run_concurrently(spark, load_jobs)))


def load_trade_tables(
    spark: SparkSession,
    namespace: str,
    patterns: Mapping[str, str],
    parent_folder: str | None = None,
) -> dict[str, int]:
    """Load the eight TPC-H tables with layouts optimised for their common joins and date filters.

    ``orders`` and ``lineitem`` are co-bucketed by order key and sorted by date within each file.
    """
    lineitem_buckets = estimate_bucket_count(total_bytes(spark, patterns["lineitem"]))
    partsupp_buckets = estimate_bucket_count(total_bytes(spark, patterns["partsupp"]))
    layouts = {
        "lineitem": bucket_by_key(
            "l_orderkey", buckets=lineitem_buckets, sorted_by=["l_shipdate"]
        ),
        "orders": bucket_by_key(
            "o_orderkey", buckets=lineitem_buckets, sorted_by=["o_orderdate"]
        ),
        "part": bucket_by_key("p_partkey", buckets=partsupp_buckets),
        "partsupp": bucket_by_key("ps_partkey", buckets=partsupp_buckets),
        "customer": cluster_by_range("c_nationkey", "c_custkey"),
        "supplier": cluster_by_range("s_nationkey", "s_suppkey"),
        "nation": cluster_by_range("n_regionkey"),
    }
    return load_tables(spark, namespace, patterns, layouts, parent_folder)
