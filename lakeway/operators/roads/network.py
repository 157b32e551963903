"""The road network as two tables: located vertices, and edges with travel times."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, when

from lakeway.functions import road_rules
from lakeway.functions.geodesy import length_metres
from lakeway.functions.geometry import WGS84
from lakeway.operators.numbering import number_along_curve
from lakeway.operators.roads.segments import (
    filter_drivable,
    locate_connectors,
    split,
    usable,
)
from lakeway.parallel import run_concurrently, repartition_small_scan
from lakeway.workspace import MaterializedResult, checkpoint

VERTEX_COLUMNS = ("vertex_id", "connector_id", "geometry")
EDGE_COLUMNS = (
    "id",
    "piece_no",
    "edge_id",
    "source_vertex_id",
    "target_vertex_id",
    "connector_source",
    "connector_target",
    "length",
    "cost",
    "reverse_cost",
    "class",
    "subclass",
    "surface",
    "speed_kmph",
    "primary_name",
    "one_way",
    "geometry",
)


@dataclass(frozen=True)
class RoadNetwork:
    """Tables with ``VERTEX_COLUMNS`` and ``EDGE_COLUMNS``. Lengths are in metres and costs in seconds."""

    vertices: DataFrame
    edges: DataFrame

    def graph_edges(self) -> DataFrame:
        """The edges in the form that the graph operators take."""
        return self.edges.selectExpr(
            "edge_id AS edge",
            "source_vertex_id AS source",
            "target_vertex_id AS target",
            "cost",
            "reverse_cost",
        )

    def positions(self) -> DataFrame:
        """Each ``vertex`` with its ``x`` and ``y``."""
        return self.vertices.selectExpr(
            "vertex_id AS vertex", "geometry.x", "geometry.y"
        )

    def without_classes(self, classes: Sequence[str]) -> RoadNetwork:
        """The network with the edges of ``classes`` closed. All vertices stay."""
        return replace(self, edges=self.edges.filter(~col("class").isin(*classes)))

    def with_class_factors(self, factors: Mapping[str, float]) -> RoadNetwork:
        """The network with each class's costs multiplied by its factor, 1 if it has none."""
        if not all(0 < factor < math.inf for factor in factors.values()):
            raise ValueError("Class factors must be positive and finite.")
        factor = lit(1.0)
        for road_class, value in factors.items():
            factor = when(col("class") == road_class, float(value)).otherwise(factor)
        scaled = {
            name: when(col(name) >= 0, col(name) * factor).otherwise(col(name))
            for name in ("cost", "reverse_cost")
        }
        return replace(self, edges=self.edges.withColumns(scaled))


def decode_drivable_roads(segments: DataFrame) -> DataFrame:
    """The raw segments that become part of the network, decoded."""
    return usable(repartition_small_scan(filter_drivable(segments), "id"))


def resolve_connector_locations(roads: DataFrame) -> DataFrame:
    """One ``geometry`` per ``connector_id``, from the least ``segment_id`` and then ``at`` that name it."""
    return (
        locate_connectors(roads)
        .filter("connector_id IS NOT NULL")
        .groupBy("connector_id")
        .agg(expr("min(struct(id, `at`, x, y)) AS first"))
        .selectExpr(
            "connector_id",
            f"named_struct('srid', {WGS84}, 'x', first.x, 'y', first.y) AS geometry",
            "first.id AS segment_id",
            "first.`at`",
        )
    )


def build_vertices(roads: DataFrame) -> MaterializedResult:
    """The vertices of ``usable_roads``, numbered from 1 by place, which snapping and routing profit from."""
    placed = resolve_connector_locations(roads).select("connector_id", "geometry")
    numbered = number_along_curve(placed, ["connector_id"], "vertex_id")
    return replace(numbered, frame=numbered.frame.select(*VERTEX_COLUMNS))


def compute_piece_costs(pieces: DataFrame) -> DataFrame:
    """The pieces that become edges, with their ``length``, ``cost`` and ``reverse_cost``."""
    return (
        filter_drivable(pieces)
        .filter("connector_source IS NOT NULL AND connector_target IS NOT NULL")
        .withColumn("length", expr(length_metres("geometry.points")))
        .withColumn("cost", expr(road_rules.travel_seconds("length", "speed_kmph")))
        .withColumn(
            "reverse_cost",
            expr(f"if(one_way, {road_rules.ONE_WAY_REVERSE_COST}D, cost)"),
        )
    )


def attach_vertices(pieces: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add the vertex numbers of each piece's two connectors."""
    numbers = vertices.select("connector_id", "vertex_id")
    for end in ("source", "target"):
        pieces = pieces.join(
            numbers.toDF(f"connector_{end}", f"{end}_vertex_id"), f"connector_{end}"
        )
    return pieces


def derive_network(segments: DataFrame) -> RoadNetwork:
    """The network of raw ``segments``, for use within this application. See ``build`` for storing one."""
    # Saved, so that the geometry is decoded once for both tables.
    roads = checkpoint(
        decode_drivable_roads(segments.select(*road_rules.SEGMENT_COLUMNS))
    ).frame
    numbered_pieces = compute_piece_costs(split(roads)).withColumn(
        "edge_id", monotonically_increasing_id() + 1
    )
    vertices, pieces = run_concurrently(
        segments.sparkSession,
        [lambda: build_vertices(roads), lambda: checkpoint(numbered_pieces)],
    )
    return RoadNetwork(
        vertices.frame,
        attach_vertices(pieces.frame, vertices.lookup).select(*EDGE_COLUMNS),
    )
