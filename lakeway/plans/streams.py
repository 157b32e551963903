"""Run each streaming job over all available files of a source table and return its stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, year

from lakeway.functions.money import exact_sum
from lakeway.operators.graph.cells import CELL_EDGES
from lakeway.operators.roads.build import stored_network
from lakeway.operators.roads.network import (
    derive_network,
    build_vertices,
    decode_drivable_roads,
)
from lakeway.operators.roads.router import Router
from lakeway.sources import schemas
from lakeway.sources.tables import read_table, table_pattern
from lakeway.streaming import order_lines, road_network, trips
from lakeway.streaming.runtime import StreamStore, read_file_stream


def _create_stream_and_store(
    spark: SparkSession, data_dir: str, table: str, schema: str
) -> tuple[DataFrame, StreamStore]:
    return read_file_stream(
        spark, table_pattern(data_dir, table), schema
    ), StreamStore.scratch(spark, "stream")


LOADED_LINES_BY_YEAR_SQL = """
    SELECT year(l_shipdate)::INT AS ship_year, count(*) AS line_count,
           count(DISTINCT l_orderkey) AS order_count, sum(l_extendedprice) AS total_price
    FROM (SELECT DISTINCT * FROM lake_lineitem)
    GROUP BY ALL"""


def loaded_lines_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate line items, then aggregate the target table by ship year."""
    line_items, store = _create_stream_and_store(
        spark, data_dir, "lake_lineitem", schemas.TRADE_SCHEMAS["lineitem"]
    )
    order_lines.load_lines(line_items, store).awaitTermination()
    return (
        spark.table(store.table("lineitem"))
        .groupBy(year("l_shipdate").alias("ship_year"))
        .agg(
            count("*").alias("line_count"),
            count_distinct("l_orderkey").alias("order_count"),
            exact_sum("l_extendedprice").alias("total_price"),
        )
    )


def running_pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the pricing summary incrementally as line item files arrive, and return it."""
    line_items, store = _create_stream_and_store(
        spark, data_dir, "lake_lineitem", schemas.TRADE_SCHEMAS["lineitem"]
    )
    order_lines.maintain_pricing_summary(line_items, store).awaitTermination()
    return spark.table(store.table("pricing_summary"))


def routed_requests(
    spark: SparkSession, data_dir: str, cell_edges: int = CELL_EDGES
) -> DataFrame:
    """Route each trip request and return the stored results, with retries deduplicated."""
    requests, store = _create_stream_and_store(
        spark, data_dir, "trip_requests", schemas.TRIP_REQUESTS_SCHEMA
    )
    router = Router(
        derive_network(read_table(spark, data_dir, "map_segments")), cell_edges
    )
    trips.route_requests(requests, router, store).awaitTermination()
    return spark.table(store.table("answers"))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct trips by hour and origin vertex, handling retries and late-arriving data."""
    requests, store = _create_stream_and_store(
        spark, data_dir, "trip_requests", schemas.TRIP_REQUESTS_SCHEMA
    )
    vertices = build_vertices(
        decode_drivable_roads(read_table(spark, data_dir, "map_segments"))
    ).frame
    trips.maintain_hourly_demand(requests, vertices, store).awaitTermination()
    return spark.table(store.table("demand")).drop("day")


def incremental_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the network incrementally from a segment stream, and return each vertex with its degree."""
    segments, store = _create_stream_and_store(
        spark, data_dir, "map_segments", schemas.SEGMENTS_SCHEMA
    )
    road_network.maintain_network(segments, store).awaitTermination()
    network = stored_network(spark, store.namespace)
    endpoints = network.edges.selectExpr(
        "explode(array(source_vertex_id, target_vertex_id)) AS vertex_id"
    )
    return network.vertices.join(
        endpoints.groupBy("vertex_id").count(), "vertex_id", "left"
    ).selectExpr(
        "connector_id",
        "vertex_id",
        "geometry.x",
        "geometry.y",
        "coalesce(count, 0) AS edge_ends",
    )
