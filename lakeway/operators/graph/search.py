"""Batched least-cost searches that propagate labels between the cells of a partitioned graph.

A label records the cost at which a search can reach a vertex. In each pass, every cell relaxes its arcs
starting from the labels it just received. Labels that improve on the best known cost are logged, and those
at shared vertices are propagated to neighbouring cells, until no remaining label can improve the result.

A search propagates only the labels within its *horizon*, a cost threshold that widens once they are exhausted.
The rest stay pending in the log, and most are never needed because the targets are reached at a lower cost first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    nullif,
    when,
)

from lakeway.operators.graph.cells import CellGraph
from lakeway.operators.graph.relaxation import search_widening_factor
from lakeway.operators.graph.sweeps import sweep_cells
from lakeway.workspace import (
    MaterializedResult,
    ScratchTable,
    checkpoint,
    read_scratch_tables,
    write_scratch,
)

MAX_PASSES = 5_000
# Compact the label log once it has this many scratch tables.
LOG_PARTS = 8

# Equal-cost paths can differ by rounding error. Relative improvements below this do not trigger another pass.
_ROUNDING_TOLERANCE = 1e-13


class SearchNotConvergedError(RuntimeError):
    """Raised when labels are still improving after the maximum number of passes."""


@dataclass(frozen=True)
class SearchOptions:
    """``slack`` allows costs of up to ``1 + slack`` times the optimum. ``effort`` counts expanded labels."""

    slack: float = 0.0
    max_passes: int = MAX_PASSES
    effort: Accumulator | None = None

    def __post_init__(self) -> None:
        if self.slack < 0:
            raise ValueError("The slack must not be negative.")


class _SearchState:
    """The active searches and a label log to which each pass appends only the labels it improved."""

    def __init__(self, searches: DataFrame):
        self.searches = searches
        self._log: list[ScratchTable] = []
        self._stored_searches: list[ScratchTable] = []

    @property
    def labels(self) -> DataFrame:
        """All logged labels, including any superseded by later passes."""
        return read_scratch_tables(self._log)

    @property
    def has_open_labels(self) -> bool:
        """Whether any label could be propagated in another pass."""
        return any(table.metrics["open"] for table in self._log)

    def log(self, new_labels: DataFrame, pass_no: int) -> None:
        """Append the labels that improve on the best logged cost for their search and vertex."""
        candidates = new_labels.withColumn("pass_no", lit(pass_no))
        if self._log:
            existing_labels = self.labels.drop("legs", "steps").join(
                self.searches, "search", "left_semi"
            )
            candidates = candidates.unionByName(
                existing_labels, allowMissingColumns=True
            )
        self._log.append(
            _write_labels(
                _select_min_cost_labels(candidates).filter(col("pass_no") == pass_no)
            )
        )

    def continue_with(self, searches: DataFrame) -> bool:
        """Keep only ``searches`` active, compact the log if needed, and return whether any search remains."""
        active_searches = write_scratch(searches)
        _release_tables(self._stored_searches)
        self.searches, self._stored_searches = active_searches.lookup, [active_searches]
        if active_searches.rows and len(self._log) >= LOG_PARTS:
            active_labels = self.labels.filter("NOT wanted").join(
                self.searches, "search", "left_semi"
            )
            compacted = _write_labels(
                _select_min_cost_labels(
                    active_labels.unionByName(self.labels.filter("wanted"))
                )
            )
            _release_tables(self._log)
            self._log = [compacted]
        return active_searches.rows > 0

    def close(self) -> MaterializedResult:
        """Return the final wanted labels with a count of those that ``crossed`` cells, and release scratch tables."""
        results = checkpoint(
            _select_min_cost_labels(self.labels.filter("wanted")),
            crossed=expr("count_if(pass_no > 1)"),
        )
        _release_tables(self._log + self._stored_searches)
        return results


def _write_labels(labels: DataFrame) -> ScratchTable:
    return write_scratch(labels, open=count_if("open"))


def _release_tables(tables: list[ScratchTable]) -> None:
    for table in tables:
        table.release()


def _select_min_cost_labels(labels: DataFrame) -> DataFrame:
    """Keep the minimum-cost label per search and vertex. Ties go to the earlier pass, so zero-cost cycles terminate."""
    rank_expr = f"cost * (1 + pass_no * {_ROUNDING_TOLERANCE}D) AS rank"
    value_columns = ", ".join(
        name for name in labels.columns if name not in ("search", "vertex", "pass_no")
    )
    best_label = expr(f"min(struct({rank_expr}, pass_no, {value_columns})) AS best")
    return (
        labels.groupBy("search", "vertex")
        .agg(best_label)
        .select("search", "vertex", "best.*")
        .drop("rank")
    )


def run_searches(
    graph: CellGraph,
    seeds: DataFrame,
    searches: DataFrame,
    targets: DataFrame | None = None,
    options: SearchOptions = SearchOptions(),
) -> MaterializedResult:
    """Run passes until the searches converge, and return the final labels of the wanted vertices.

    ``seeds`` has ``search``, ``vertex``, ``cost`` and ``origin`` columns, plus empty ``legs`` to enable path tracing.
    ``searches`` has one row per ``search`` with its ``limit``, its initial ``horizon`` and any other settings for
    ``sweep_cells``. If ``targets`` is given, each search's limit is tightened to its maximum target cost.
    """
    state = _SearchState(searches)
    frontier = seeds.join(graph.members.select("vertex", "cell"), "vertex").join(
        searches, "search"
    )
    for pass_no in range(1, options.max_passes + 1):
        active_targets = (
            targets
            if targets is None or pass_no == 1
            else targets.join(state.searches, "search", "left_semi")
        )
        state.log(
            sweep_cells(graph, frontier, active_targets, options.slack, options.effort),
            pass_no,
        )
        if not state.has_open_labels:
            return state.close()
        if targets is not None and pass_no == 1:
            targets = checkpoint(_filter_border_reachable_targets(graph, targets)).frame

        # Labels from earlier passes have already been propagated up to the previous horizon (``served``).
        is_pending = expr(f"open AND (pass_no = {pass_no} OR estimate > served)")
        in_bounds = col("estimate") < col("limit") / (1 + options.slack)
        # Once all targets are reached, the limit bounds the search, so widening gradually would only add passes.
        next_horizon = greatest(
            "horizon",
            col("estimate") * search_widening_factor(options.slack),
            nullif("limit", lit(math.inf)),
        )
        progress = _compute_search_progress(
            state.searches.withColumn("served", col("horizon")),
            state.labels,
            is_pending,
            targets,
        )
        if not state.continue_with(
            progress.filter(in_bounds)
            .withColumn("horizon", next_horizon)
            .drop("estimate")
        ):
            return state.close()
        eligible = state.labels.join(state.searches, "search").filter(
            is_pending & in_bounds & expr("estimate <= horizon")
        )
        frontier = checkpoint(_propagate_labels(graph, eligible, targets)).frame
    raise SearchNotConvergedError(
        f"Some searches had not settled after {options.max_passes} passes."
    )


def _compute_search_progress(
    searches: DataFrame,
    labels: DataFrame,
    is_pending: Column,
    targets: DataFrame | None,
) -> DataFrame:
    """Return each search with the minimum ``estimate`` of its pending labels.

    If ``targets`` is given, also set ``target_count``, and set ``limit`` to the maximum target cost (null if none).
    """
    label_costs = labels.join(searches.select("search", "served"), "search").select(
        "search",
        when(is_pending, col("estimate")).alias("estimate"),
        expr("if(wanted, vertex, NULL) AS vertex"),
        "cost",
    )
    min_estimate = F.min("estimate").alias("estimate")
    if targets is None:
        return label_costs.groupBy("search").agg(min_estimate).join(searches, "search")
    target_defaults = targets.selectExpr(
        "search", "vertex", "double('inf') AS cost", "true AS is_target"
    )
    return (
        label_costs.unionByName(target_defaults, allowMissingColumns=True)
        .groupBy("search", "vertex")
        .agg(
            min_estimate,
            F.min("cost").alias("cost"),
            bool_or("is_target").alias("is_target"),
        )
        .groupBy("search")
        .agg(
            min_estimate,
            expr("max(if(is_target, cost, NULL)) AS `limit`"),
            count("is_target").alias("target_count"),
        )
        .join(searches.drop("limit", "target_count"), "search")
    )


def _filter_border_reachable_targets(graph: CellGraph, targets: DataFrame) -> DataFrame:
    """Return the targets that are reachable from the border of one of their cells.

    Any other target, such as the start of a one-way street, can only be found in the first pass. Dropping it
    prevents its search from needlessly exploring the entire component.
    """
    borders = graph.members.filter("shared").join(targets, "cell", "left_semi")
    seeds = borders.selectExpr(
        "cell", "0L AS search", "vertex", "0D AS cost", "0L AS origin"
    )
    reached = sweep_cells(
        graph, seeds, targets.selectExpr("cell", "0L AS search", "vertex").distinct()
    )
    return targets.join(
        reached.select("vertex").union(borders.select("vertex")), "vertex", "left_semi"
    )


def _propagate_labels(
    graph: CellGraph, labels: DataFrame, targets: DataFrame | None
) -> DataFrame:
    """Convert labels to seeds. Labels at shared vertices seed the neighbouring cells; the rest reseed their own cell.

    A search only passes through a cell that contains none of its targets, so it uses the overlay there if available.
    """
    if "legs" in labels.columns:
        leg_expr = (
            "struct(cell AS cell, entry AS entry, vertex AS exit, cost AS exit_cost)"
        )
        labels = labels.withColumn("legs", expr(f"array_append(legs, {leg_expr})"))
    seeds = (
        labels.withColumnRenamed("cell", "came_from")
        .join(graph.members.filter("shared").select("vertex", "cell"), "vertex", "left")
        .filter("cell IS NULL OR came_from NOT IN (cell, ~cell)")
    )
    if graph.overlay is not None and targets is not None:
        target_cells = targets.selectExpr("search", "cell", "true AS stops").distinct()
        seeds = seeds.join(target_cells, ["search", "cell"], "left").withColumn(
            "cell", expr("if(stops, cell, ~cell)")
        )
    columns_to_drop = (
        "came_from",
        "stops",
        "pass_no",
        "estimate",
        "entry",
        "open",
        "wanted",
        "steps",
        "served",
    )
    return seeds.withColumn("cell", coalesce("cell", "came_from")).drop(
        *columns_to_drop
    )


def least_costs(
    graph: CellGraph,
    seeds: DataFrame,
    wanted: DataFrame | None = None,
    max_cost: float = math.inf,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Return each search's minimum ``cost`` to every ``vertex`` reachable within ``max_cost``.

    ``seeds`` has ``search``, ``vertex``, an initial ``cost`` and an ``origin``, with at most one row per search
    and vertex. The result has the same columns, with ``origin`` taken from the seed that gave the minimum cost.
    If ``wanted`` is given, only the vertices in its ``vertex`` column are returned.
    """
    seeds = seed_labels = checkpoint(
        seeds.select("search", "vertex", "cost", "origin")
    ).frame
    if wanted is None:
        graph = replace(
            graph, arcs=graph.arcs.withColumn("wanted", lit(True)), overlay=None
        )
    else:
        wanted_flags = checkpoint(
            wanted.select("vertex").distinct().withColumn("wanted", lit(True))
        ).lookup
        graph = graph.annotated(wanted_flags)
        seed_labels = seeds.join(wanted_flags, "vertex", "left_semi")

    limit = lit(math.nextafter(max_cost, math.inf))
    searches = seeds.select(
        "search", limit.alias("limit"), limit.alias("horizon")
    ).distinct()
    labels = run_searches(
        graph, seeds, searches, options=SearchOptions(max_passes=max_passes)
    ).frame
    return (
        labels.select(*seeds.columns)
        .unionByName(seed_labels.filter(col("cost") < limit))
        .groupBy("search", "vertex")
        .agg(expr("min(struct(cost, origin)) AS best"))
        .select("search", "vertex", "best.*")
    )
