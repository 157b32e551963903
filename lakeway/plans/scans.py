"""Reports that query data lake files in place. Each takes its input as paths or a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    expr,
    lit,
    replace,
    split,
    url_decode,
    year,
)

from lakeway.functions.geometry import planar_length
from lakeway.functions.money import exact_sum
from lakeway.functions.wkt import parse_line
from lakeway.operators.profile import stack
from lakeway.parallel import run_concurrently
from lakeway.sources.catalog import quote_identifier
from lakeway.sources.datasets import publish_parquet
from lakeway.sources.files import (
    PINNED_OPTIONS,
    list_files,
    write_file_manifest,
    read_parquet,
)
from lakeway.sources.iceberg import read_iceberg
from lakeway.workspace import new_folder_path


def feature_coverage(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Compute the row count and bounding box of each ``theme``/``type`` partition matched by the patterns."""
    bboxes = (
        read_parquet(spark, pattern).select("theme", "type", "bbox.*")
        for pattern in patterns
    )
    bounds = (
        expr(f"{bound[1:]}(nanvl({bound}, NULL)) AS {bound}")
        for bound in ("xmin", "xmax", "ymin", "ymax")
    )
    return (
        reduce(DataFrame.unionByName, bboxes)
        .groupBy("theme", "type")
        .agg(count("*").alias("row_count"), *bounds)
    )


def order_history(spark: SparkSession, metadata_paths: Sequence[str]) -> DataFrame:
    """Aggregate orders by year for each Iceberg table snapshot. Snapshots are numbered from 1 in input order."""
    snapshots = run_concurrently(
        spark, [partial(read_iceberg, spark, path) for path in metadata_paths]
    )
    return (
        stack(
            {
                index: df.select("o_orderdate", "o_totalprice")
                for index, df in enumerate(snapshots, 1)
            },
            "state",
        )
        .groupBy("state", year("o_orderdate").alias("order_year"))
        .agg(
            count("*").alias("order_count"),
            exact_sum("o_totalprice").alias("total_price"),
        )
    )


def folder_totals(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Count files, bytes and rows per subfolder of ``root`` for Parquet files matching the relative ``pattern``."""
    listing = list_files(spark, f"{root}/{pattern}")
    # Counting rows reads no data columns, so a placeholder schema works regardless of the files' schemas.
    reader = spark.read.schema("_absent int").options(**PINNED_OPTIONS)
    df = reader.parquet(write_file_manifest(listing, new_folder_path(spark, "pinned")))
    row_counts = df.groupBy(col("_metadata.file_path").alias("path")).count()
    folder = element_at(split("path", "/"), -1 - pattern.count("/"))
    decoded_folder = url_decode(replace(folder, lit("+"), lit("%2B")))
    return (
        listing.select(folder.alias("folder"), "size_bytes")
        .unionByName(
            row_counts.select(decoded_folder.alias("folder"), "count"),
            allowMissingColumns=True,
        )
        .groupBy("folder")
        .agg(
            count("size_bytes").alias("file_count"),
            F.sum("size_bytes").alias("byte_count"),
            expr("coalesce(sum(count), 0) AS row_count"),
        )
    )


def parsed_lines(features: DataFrame) -> DataFrame:
    """Parse each WKT ``geometry`` as a linestring and return its parse status, point count, first point and length."""
    # Catalyst does not inline generators, so each WKT string is parsed once even though ``points`` is reused.
    parsed = features.selectExpr(
        "id", f"explode(array({parse_line('geometry')})) AS points"
    )
    return parsed.selectExpr(
        "id",
        "points IS NOT NULL AS parsed",
        "array_size(points) AS point_count",
        "points[0].x AS first_x",
        "points[0].y AS first_y",
        f"{planar_length('points')} AS planar_length",
    )


def registered_features(
    spark: SparkSession,
    namespace: str,
    patterns: Mapping[str, str],
    parent_folder: str | None = None,
) -> DataFrame:
    """Register map tables over ``theme``/``type`` partitions, then query them by name to list every feature."""
    publish_parquet(spark, namespace, patterns, parent_folder)

    def query_features(table: str) -> DataFrame:
        return spark.sql(f"""
            SELECT id, theme, type, {len(spark.table(table).columns)} AS column_count, version, bbox.xmin,
                   length(geometry) AS geometry_bytes
            FROM {quote_identifier(table)}""")

    return stack(
        {name: query_features(f"{namespace}.{name}") for name in patterns}, "table_name"
    )
