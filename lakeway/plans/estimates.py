"""Approximate queries that use sketches and ML models where exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    year,
)

from lakeway.operators.graph.cells import CELL_EDGES
from lakeway.operators.roads import learning
from lakeway.operators.roads.network import (
    compute_piece_costs,
    derive_network,
    decode_drivable_roads,
)
from lakeway.operators.roads.router import Router
from lakeway.operators.roads.segments import split
from lakeway.sources.tables import TradeTables, read_table
from lakeway.workspace import checkpoint

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1%.
SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _approx_count_distinct(column: str) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(column, SKETCH_BITS))


def brand_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items and estimate distinct suppliers and orders per brand and ship year."""
    tables = TradeTables(spark, data_dir)
    return (
        tables["lineitem"]
        .join(tables["part"], expr("l_partkey = p_partkey"))
        .groupBy("p_brand", year("l_shipdate").alias("ship_year"))
        .agg(
            count("*").alias("line_count"),
            _approx_count_distinct("l_suppkey").alias("supplier_estimate"),
            _approx_count_distinct("l_orderkey").alias("order_estimate"),
        )
    )


def edge_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 edge travel times per road class to help detect implausible costs."""
    edges = compute_piece_costs(
        split(decode_drivable_roads(read_table(spark, data_dir, "map_segments")))
    )
    quantiles = percentile_approx("cost", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        edges.groupBy("class")
        .agg(count("*").alias("edges"), quantiles.alias("costs"))
        .selectExpr(
            "class", "edges", "costs[0] AS p50", "costs[1] AS p90", "costs[2] AS p99"
        )
    )


def predicted_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a speed for every road. Roads whose id ends in 0, 1 or 2 are held out for evaluation."""
    roads = decode_drivable_roads(read_table(spark, data_dir, "map_segments"))
    return learning.predict_speeds(
        roads, held_out=expr("right(id, 1) IN ('0', '1', '2')")
    )


def predicted_trip_times(
    spark: SparkSession, data_dir: str, cell_edges: int = CELL_EDGES
) -> DataFrame:
    """Return actual and predicted times for routed trips. Trip ids divisible by 5 are held out for evaluation."""
    routed_trips = checkpoint(
        Router(derive_network(read_table(spark, data_dir, "map_segments")), cell_edges)
        .travel_times(read_table(spark, data_dir, "trip_requests"))
        .filter("seconds IS NOT NULL")
        .selectExpr(
            "trip_id",
            "trip_id % 5 = 0 AS held_out",
            "seconds",
            "source_point AS origin",
            "target_point AS destination",
        )
    ).frame
    model = learning.fit_travel_times(routed_trips.filter("NOT held_out"))
    return learning.predict_travel_times(model, routed_trips).drop(
        "origin", "destination"
    )
