"""Directed shortest paths for a table of vertex pairs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    when,
    xxhash64,
)

from lakeway.operators.graph.cells import CellGraph
from lakeway.operators.graph.guidance import NUM_LANDMARK_COSTS
from lakeway.operators.graph.relaxation import search_widening_factor
from lakeway.operators.graph.search import MAX_PASSES, SearchOptions, run_searches
from lakeway.operators.graph.sweeps import LEGS_TYPE, sweep_cells
from lakeway.workspace import MaterializedResult, checkpoint

BBOX_COLUMNS = ("xmin", "xmax", "ymin", "ymax")

# A path can only revisit a vertex through zero-cost edges, so removing the cycle does not change its cost.
_PREFIX_LENGTH_BEFORE_LOOP = (
    "coalesce(int(nullif(array_position(kept.vertex, step.vertex), 0)) - 1, size(kept))"
)
STEPS_WITHOUT_LOOPS = f"""CASE WHEN size(array_distinct(steps.vertex)) = size(steps) THEN steps ELSE aggregate(
    steps, slice(steps, 1, 0), (kept, step) -> array_append(slice(kept, 1, {_PREFIX_LENGTH_BEFORE_LOOP}), step)) END"""


def path_costs(
    graph: CellGraph, pairs: DataFrame, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Return ``source``, ``target`` and shortest-path ``cost`` for each distinct reachable pair, excluding self-pairs.

    With slack, the search stops early and returns the cost of a real path, at most ``1 + slack`` times the
    optimum. If the graph is annotated with ``x`` and ``y``, each pair may have one bounding box in ``BBOX_COLUMNS``
    that its path must stay within. A pair may also have a ``guess``, an estimated upper bound on its cost.
    This speeds up searches on a graph without landmarks and never changes a shortest-path cost.
    """
    return _find_target_labels(graph, pairs, options).frame.selectExpr(
        "origin AS source", "vertex AS target", "cost"
    )


def shortest_paths(
    graph: CellGraph, pairs: DataFrame, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return the ``path_costs`` columns plus the ``steps`` of one cycle-free shortest path. Ignores bounding boxes.

    Each step has its ``vertex``, the ``edge`` taken next, that edge's ``cost`` and the cumulative cost
    ``agg_cost``. The last step is the target, with a null edge.
    """
    empty_legs_expr = f"CAST(array() AS {LEGS_TYPE}) AS legs"
    target_labels = _find_target_labels(
        graph,
        pairs.drop(*BBOX_COLUMNS),
        SearchOptions(max_passes=max_passes),
        empty_legs_expr,
    )
    last_step = "named_struct('vertex', vertex, 'edge', bigint(NULL), 'cost', 0D, 'agg_cost', cost)"
    paths = target_labels.frame.selectExpr(
        "origin AS source",
        "vertex AS target",
        "cost",
        f"array_append(steps, {last_step}) AS steps",
        "legs",
    )
    return (
        _expand_path_legs(graph, paths)
        if target_labels.metrics["crossed"]
        else paths.drop("legs")
    )


def _find_target_labels(
    graph: CellGraph, pairs: DataFrame, options: SearchOptions, *extra_seed_exprs: str
) -> MaterializedResult:
    """Return the final label of each pair's target. Pairs with the same source share a search unless they have bounding boxes."""
    bbox_columns = [name for name in BBOX_COLUMNS if name in pairs.columns]
    cost_estimate = col("guess") if "guess" in pairs.columns else lit(None)
    distinct_pairs = (
        pairs.filter("source <> target")
        .groupBy("source", "target", *bbox_columns)
        .agg(coalesce(F.max(cost_estimate), lit(math.inf)).alias("guess"))
        .withColumn(
            "search", xxhash64("source", "target") if bbox_columns else col("source")
        )
    )
    target_cells = distinct_pairs.join(
        graph.members.selectExpr("vertex AS target", "component", "cell"), "target"
    ).join(
        graph.members.selectExpr("vertex AS source", "component"),
        ["source", "component"],
        "left_semi",
    )
    targets = checkpoint(target_cells.withColumnRenamed("target", "vertex")).frame

    base_aggs = [
        count_distinct("vertex").alias("target_count"),
        lit(math.inf).alias("limit"),
    ]
    if graph.marks is None:
        enriched_targets = targets
        heuristic_aggs = [F.max("guess").alias("horizon")]
    else:
        goal = array(
            *(F.min(col("marks")[index]) for index in range(NUM_LANDMARK_COSTS))
        )
        lower_bound = expr(
            "array_max(zip_with(marks, source_marks, (there, here) -> nanvl(there - here, 0D)))"
        )
        horizon = coalesce(
            F.max(when(lower_bound < math.inf, lower_bound)), lit(0.0)
        ) * search_widening_factor(options.slack)
        enriched_targets = targets.join(graph.marks, "vertex").join(
            graph.marks.toDF("source", "source_marks"), "source"
        )
        heuristic_aggs = [horizon.alias("horizon"), goal.alias("goal")]
    searches = checkpoint(
        enriched_targets.groupBy("search", "source", *bbox_columns).agg(
            *base_aggs, *heuristic_aggs
        )
    )
    seeds = searches.frame.selectExpr(
        "search",
        "source AS vertex",
        "0D AS cost",
        "source AS origin",
        *extra_seed_exprs,
    )
    return run_searches(
        graph,
        seeds,
        searches.lookup.drop("source"),
        targets.select("cell", "search", "vertex"),
        options,
    )


def _expand_path_legs(graph: CellGraph, paths: DataFrame) -> DataFrame:
    """Reconstruct the steps of every distinct leg through an earlier cell, then concatenate each path's legs in order."""
    legs = paths.selectExpr(
        "source", "target", "cost", "posexplode(legs) AS (leg_no, leg)"
    ).select("*", "leg.*")
    targets = checkpoint(
        legs.selectExpr("cell", "entry AS search", "exit AS vertex").distinct()
    ).frame
    seeds = targets.selectExpr(
        "cell", "search", "search AS vertex", "0D AS cost", "search AS origin"
    )
    leg_paths = sweep_cells(
        graph, seeds.withColumn("legs", array().cast(LEGS_TYPE)), targets
    ).filter("wanted")
    offset_steps_expr = """transform(steps, step -> named_struct(
        'vertex', step.vertex, 'edge', step.edge, 'cost', step.cost,
        'agg_cost', exit_cost - leg_cost + step.agg_cost))"""
    expanded_legs = legs.join(
        leg_paths.selectExpr(
            "cell", "entry", "vertex AS exit", "cost AS leg_cost", "steps"
        ),
        ["cell", "entry", "exit"],
    )
    return (
        expanded_legs.selectExpr(
            "source", "target", "cost", "leg_no", f"{offset_steps_expr} AS steps"
        )
        .union(paths.selectExpr("source", "target", "cost", "size(legs)", "steps"))
        .groupBy("source", "target", "cost")
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(leg_no, steps))).steps) AS steps"
            )
        )
        .withColumn("steps", expr(STEPS_WITHOUT_LOOPS))
    )
