"""Jobs that register, cache, load, bucket and cluster lake tables. Each returns a report on its output."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, trunc, year

from lakeway.functions.geometry import is_valid_lon_lat
from lakeway.functions.money import exact_sum, total_revenue
from lakeway.functions.nested import row_json
from lakeway.operators.features import Extent, filter_within_extent
from lakeway.operators.profile import audit_key, fingerprint, stack
from lakeway.parallel import run_concurrently
from lakeway.plans.geo import CITY_EXTENT, WORLD_EXTENT
from lakeway.sources import catalog, datasets
from lakeway.sources.files import data_files, total_bytes
from lakeway.sources.layout import (
    estimate_bucket_count,
    bucket_by_key,
    cluster_by_location,
    cluster_by_range,
    estimate_file_count,
)
from lakeway.sources.tables import (
    MAP_TABLES,
    TradeTables,
    read_table,
    table_path,
    table_pattern,
    trade_patterns,
)
from lakeway.workspace import scratch_root, unique_name

log = logging.getLogger(__name__)

# Trade table foreign keys as (child table, child columns, parent table, parent columns).
FOREIGN_KEYS = (
    ("nation", ["n_regionkey"], "region", ["r_regionkey"]),
    ("supplier", ["s_nationkey"], "nation", ["n_nationkey"]),
    ("customer", ["c_nationkey"], "nation", ["n_nationkey"]),
    ("partsupp", ["ps_partkey"], "part", ["p_partkey"]),
    ("partsupp", ["ps_suppkey"], "supplier", ["s_suppkey"]),
    ("orders", ["o_custkey"], "customer", ["c_custkey"]),
    ("lineitem", ["l_orderkey"], "orders", ["o_orderkey"]),
    ("lineitem", ["l_partkey"], "part", ["p_partkey"]),
    ("lineitem", ["l_suppkey"], "supplier", ["s_suppkey"]),
    ("lineitem", ["l_partkey", "l_suppkey"], "partsupp", ["ps_partkey", "ps_suppkey"]),
)


def fingerprint_tables(
    spark: SparkSession, names: Iterable[str], namespace: str | None = None
) -> DataFrame:
    """Compute the ``fingerprint`` of each named table in ``namespace`` (default: the current namespace)."""
    prefix = f"{namespace}." if namespace else ""
    return stack(
        {name: fingerprint(spark.table(prefix + name)) for name in names}, "table_name"
    )


def _resolve_destination(
    spark: SparkSession, namespace: str | None, label: str
) -> tuple[str, str | None]:
    """Return the target namespace and its parent directory.

    An explicit namespace is persistent and uses the warehouse. Otherwise, a unique one uses scratch storage.
    """
    return (namespace, None) if namespace else (unique_name(label), scratch_root(spark))


def _estimate_table_file_count(spark: SparkSession, data_dir: str, table: str) -> int:
    return estimate_file_count(total_bytes(spark, table_path(data_dir, table)))


def cache_trade_tables(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Register the trade tables in place and cache them on executor disks for subsequent queries."""
    patterns = trade_patterns(data_dir)
    namespace, parent_dir = _resolve_destination(spark, namespace, "cached")
    datasets.publish_parquet(spark, namespace, patterns, parent_dir)
    catalog.cache_on_disk(spark, [f"{namespace}.{name}" for name in patterns])
    files_df = stack(
        {name: data_files(spark, pattern) for name, pattern in patterns.items()},
        "table_name",
    )
    return (
        files_df.groupBy("table_name")
        .agg(count("*").alias("file_count"), F.sum("size_bytes").alias("byte_count"))
        .join(
            fingerprint_tables(spark, patterns, namespace).select(
                "table_name", "row_count", "key_sum"
            ),
            "table_name",
        )
    )


def load_trade_copy(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Load the trade tables into a new namespace and fingerprint each by reading it back."""
    patterns = trade_patterns(data_dir)
    namespace, parent_dir = _resolve_destination(spark, namespace, "loaded")
    datasets.load_trade_tables(spark, namespace, patterns, parent_dir)
    return fingerprint_tables(spark, patterns, namespace)


def publish_trade_namespace(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Register the trade tables in place under a new namespace and fingerprint each by its unqualified name."""
    patterns = trade_patterns(data_dir)
    namespace, parent_dir = _resolve_destination(spark, namespace, "lake")
    datasets.publish_parquet(spark, namespace, patterns, parent_dir)
    return catalog.bind_to_session(
        spark,
        fingerprint_tables(catalog.create_isolated_session(spark, namespace), patterns),
    )


def preview_map_tables(
    spark: SparkSession, data_dir: str, limit: int = 1, offset: int = 100
) -> DataFrame:
    """Register the map tables in place and return full rows from each, paginated by id, as pretty-printed JSON."""
    namespace = unique_name("map")
    patterns = {name: table_pattern(data_dir, name) for name in MAP_TABLES}
    datasets.publish_parquet(spark, namespace, patterns, scratch_root(spark))

    def get_page(table: DataFrame) -> DataFrame:
        # Sort only the ids. The id filter is then pushed down to the full-row scan.
        ids = [
            row.id
            for row in table.select("id")
            .orderBy("id")
            .offset(offset)
            .limit(limit)
            .collect()
        ]
        return table.filter(col("id").isin(ids)).select(
            "id", row_json(pretty=True).alias("row_json")
        )

    return stack(
        {name: get_page(spark.table(f"{namespace}.{name}")) for name in MAP_TABLES},
        "table_name",
    )


def audit_foreign_keys(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Report null and orphaned foreign keys in the trade tables, which do not enforce constraints."""
    tables = TradeTables(spark, data_dir)
    audits = {
        ",".join(child_columns): audit_key(
            tables[child], child_columns, tables[parent], parent_columns
        )
        for child, child_columns, parent, parent_columns in FOREIGN_KEYS
    }
    return stack(audits, "reference")


def append_extracts(
    spark: SparkSession,
    data_dir: str,
    extents: Sequence[str] = (CITY_EXTENT, WORLD_EXTENT),
) -> DataFrame:
    """Append each extent's segments to a new table with the source schema and return totals per class."""
    segments = read_table(spark, data_dir, "map_segments")
    table = f"{catalog.create_scratch_namespace(spark, 'extracts')}.segments"
    catalog.create_table(spark, table, segments.schema)
    for extent in extents:
        rows_written = catalog.append(
            filter_within_extent(segments, Extent.from_wkt(extent)), table
        )
        log.info("Appended %d rows inside %s to %s", rows_written, extent, table)
    return (
        spark.table(table)
        .groupBy("class")
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("id").alias("distinct_ids"),
            expr("sum(coalesce(array_size(connectors), 0)) AS connector_entries"),
        )
    )


STORED_MONTHLY_SALES_SQL = """
    SELECT date_trunc('month', o_orderdate)::DATE AS order_month, count(*) AS order_count,
           sum(o_totalprice) AS total_price
    FROM lake_orders
    GROUP BY ALL"""


def stored_monthly_sales(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Overwrite ``table`` with monthly sales totals and return its contents."""
    table = table or f"{catalog.create_scratch_namespace(spark, 'sales')}.monthly"
    sales = (
        TradeTables(spark, data_dir)["orders"]
        .groupBy(trunc("o_orderdate", "month").alias("order_month"))
        .agg(
            count("*").alias("order_count"),
            exact_sum("o_totalprice").alias("total_price"),
        )
    )
    catalog.replace_table(sales, table)
    return spark.table(table)


REVENUE_FROM_KEYED_COPY_SQL = """
    SELECT o_orderpriority, count(DISTINCT o_orderkey) AS order_count, count(*) AS line_count,
           sum(l_extendedprice::DECIMAL(30,2) * (1 - l_discount)) AS revenue
    FROM lake_orders JOIN lake_lineitem ON l_orderkey = o_orderkey
    GROUP BY ALL"""


def revenue_from_keyed_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket orders and line items by order key, join them without a shuffle and sum revenue per priority."""
    namespace = catalog.create_scratch_namespace(spark, "keyed")
    num_buckets = estimate_bucket_count(
        total_bytes(spark, table_path(data_dir, "lake_lineitem"))
    )

    def write_bucketed(name: str, key: str) -> DataFrame:
        catalog.replace_table(
            read_table(spark, data_dir, name),
            f"{namespace}.{name}",
            bucket_by_key(key, buckets=num_buckets),
        )
        return spark.table(f"{namespace}.{name}")

    orders, line_items = run_concurrently(
        spark,
        [
            partial(write_bucketed, "lake_orders", "o_orderkey"),
            partial(write_bucketed, "lake_lineitem", "l_orderkey"),
        ],
    )
    return (
        line_items.groupBy("l_orderkey")
        .agg(count("*").alias("lines"), total_revenue().alias("revenue"))
        .join(orders, expr("l_orderkey = o_orderkey"))
        .groupBy("o_orderpriority")
        .agg(
            count("*").alias("order_count"),
            F.sum("lines").alias("line_count"),
            exact_sum("revenue", 4).alias("revenue"),
        )
    )


YEARLY_TOTALS_FROM_LOADED_COPY_SQL = """
    SELECT year(o_orderdate)::INT AS order_year, year(l_shipdate)::INT AS ship_year,
           count(DISTINCT o_orderkey) AS order_count, count(*) AS line_count,
           sum(l_extendedprice::DECIMAL(30,2) * (1 - l_discount)) AS revenue
    FROM lake_orders JOIN lake_lineitem ON l_orderkey = o_orderkey
    GROUP BY ALL"""


def yearly_totals_from_loaded_copy(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Load the trade tables, join orders to line items without a shuffle and aggregate by order and ship year."""
    namespace, parent_dir = _resolve_destination(spark, namespace, "loaded")
    datasets.load_trade_tables(spark, namespace, trade_patterns(data_dir), parent_dir)
    return (
        spark.table(f"{namespace}.lineitem")
        .groupBy("l_orderkey", year("l_shipdate").alias("ship_year"))
        .agg(count("*").alias("lines"), total_revenue().alias("revenue"))
        .join(spark.table(f"{namespace}.orders"), expr("l_orderkey = o_orderkey"))
        .groupBy(year("o_orderdate").alias("order_year"), "ship_year")
        .agg(
            count("*").alias("order_count"),
            F.sum("lines").alias("line_count"),
            exact_sum("revenue", 4).alias("revenue"),
        )
    )


MONTHLY_TOTALS_FROM_SORTED_COPY_SQL = """
    SELECT date_trunc('month', l_shipdate)::DATE AS ship_month, count(*) AS line_count,
           count(*) FILTER (l_discount BETWEEN 0.05 AND 0.07 AND l_quantity < 24) AS band_lines,
           sum(l_quantity) AS sum_qty
    FROM lake_lineitem
    GROUP BY ALL"""


def monthly_totals_from_sorted_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write line items sorted by ship date, discount and quantity, then aggregate the copy by month."""
    table = f"{catalog.create_scratch_namespace(spark, 'sorted')}.lineitem"
    layout = cluster_by_range(
        "l_shipdate",
        "l_discount",
        "l_quantity",
        files=_estimate_table_file_count(spark, data_dir, "lake_lineitem"),
    )
    catalog.replace_table(read_table(spark, data_dir, "lake_lineitem"), table, layout)
    return (
        spark.table(table)
        .groupBy(trunc("l_shipdate", "month").alias("ship_month"))
        .agg(
            count("*").alias("line_count"),
            expr(
                "count_if(l_discount BETWEEN 0.05 AND 0.07 AND l_quantity < 24) AS band_lines"
            ),
            exact_sum("l_quantity").alias("sum_qty"),
        )
    )


def cell_stats_from_spatial_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write segments clustered by location and report how many files each quarter-degree cell spans."""
    table = f"{catalog.create_scratch_namespace(spark, 'spatial')}.segments"
    layout = cluster_by_location(
        files=_estimate_table_file_count(spark, data_dir, "map_segments")
    )
    catalog.replace_table(read_table(spark, data_dir, "map_segments"), table, layout)
    has_valid_coords = is_valid_lon_lat("bbox.xmin", "bbox.ymin")
    return (
        spark.table(table)
        .selectExpr(
            f"if({has_valid_coords}, int(floor(4 * bbox.xmin)), NULL) AS cell_x",
            f"if({has_valid_coords}, int(floor(4 * bbox.ymin)), NULL) AS cell_y",
            "id",
            "_metadata.file_path",
        )
        .groupBy("cell_x", "cell_y")
        .agg(
            count("*").alias("segments"),
            F.min("id").alias("first_id"),
            count_distinct("file_path").alias("file_count"),
        )
    )
