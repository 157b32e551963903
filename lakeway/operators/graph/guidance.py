"""Preprocessing that shrinks the search space of point-to-point queries without changing shortest-path costs.

*Landmarks* make a search goal-directed (Goldberg and Harrelson, 2005). By the triangle inequality, the costs from and
to a few distant vertices bound the cost between any two others, so a search need not expand in all directions.
The *overlay* keeps only the arcs that connect each cell's boundary vertices, for searches that pass through the cell.
"""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, expr, lit

from lakeway.operators.graph.cells import CellGraph
from lakeway.operators.graph.search import MAX_PASSES, least_costs
from lakeway.operators.graph.sweeps import find_crossing_arcs
from lakeway.parallel import run_concurrently
from lakeway.workspace import MaterializedResult, checkpoint

# Each component has one landmark as far as possible in each of these directions.
_DIRECTIONS = ((1, 1), (1, -1), (-1, 1), (-1, -1))
NUM_LANDMARK_COSTS = 2 * len(_DIRECTIONS)


def add_landmarks_and_overlay(
    graph: CellGraph, positions: DataFrame, max_passes: int = MAX_PASSES
) -> CellGraph:
    """Return the graph with landmark costs and an overlay. ``positions`` has ``x`` and ``y`` for each ``vertex``.

    This takes a few full-graph searches plus one cell search per shared vertex. It is worthwhile when there
    are many pairs to query, or when the result is persisted.
    """
    landmark_costs, crossing_arcs = run_concurrently(
        positions.sparkSession,
        [
            lambda: _compute_landmark_costs(graph, positions, max_passes),
            lambda: checkpoint(find_crossing_arcs(graph)),
        ],
    )
    annotated_graph = graph.annotated(landmark_costs.lookup)
    overlay_arcs = annotated_graph.arcs.join(
        crossing_arcs.lookup, ["cell", "edge", "tail"], "left_semi"
    )
    overlay = overlay_arcs.withColumn("cell", expr("~cell"))
    return replace(
        annotated_graph, marks=landmark_costs.lookup, overlay=checkpoint(overlay).frame
    )


def _select_landmarks(graph: CellGraph, positions: DataFrame) -> DataFrame:
    """Return seeds for one search per direction, starting at the outermost junction of each component.

    Vertices with an in-degree and out-degree of at least three are preferred because they are rarely unreachable.
    """
    arc_endpoints = graph.arcs.filter("NOT copied").selectExpr(
        "inline(array((tail, 1, 0), (head AS tail, 0, 1)))"
    )
    degrees = (
        arc_endpoints.toDF("vertex", "out", "in")
        .groupBy("vertex")
        .agg(expr("least(sum(out), sum(`in`), 3) AS ways"))
    )
    outermost = (
        expr(f"max(struct(ways, {dx} * x + {dy} * y, vertex)).vertex")
        for dx, dy in _DIRECTIONS
    )
    return (
        degrees.join(graph.members, "vertex")
        .join(positions, "vertex")
        .groupBy("component")
        .agg(array(*outermost).alias("landmarks"))
        .selectExpr("posexplode(landmarks) AS (direction, vertex)")
        .selectExpr(
            "bigint(direction) AS search", "vertex", "0D AS cost", "vertex AS origin"
        )
    )


def _compute_landmark_costs(
    graph: CellGraph, positions: DataFrame, max_passes: int
) -> MaterializedResult:
    """Return each vertex's costs from the landmarks, followed by its negated costs to them (infinite if unreachable)."""
    seeds = checkpoint(_select_landmarks(graph, positions)).frame
    searches = [
        partial(least_costs, search_graph, seeds, max_passes=max_passes)
        for search_graph in (graph, graph.mirrored())
    ]
    forward_costs, backward_costs = run_concurrently(positions.sparkSession, searches)
    costs = (
        forward_costs.select("vertex", "search", "cost")
        .union(
            backward_costs.selectExpr("vertex", f"search + {len(_DIRECTIONS)}", "-cost")
        )
        .union(graph.members.selectExpr("vertex", "NULL", "NULL"))
    )
    unreachable_costs = [math.inf] * len(_DIRECTIONS) + [-math.inf] * len(_DIRECTIONS)
    landmark_costs = (
        coalesce(expr(f"min(cost) FILTER (WHERE search = {index})"), lit(default))
        for index, default in enumerate(unreachable_costs)
    )
    return checkpoint(
        costs.groupBy("vertex").agg(array(*landmark_costs).alias("marks"))
    )
