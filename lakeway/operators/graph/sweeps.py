"""One pass of a search: dealing the cells and the work in them to tasks."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lakeway.operators.graph.cells import CellGraph
from lakeway.operators.graph.relaxation import LabelChunk, relax_cell
from lakeway.parallel import task_count
from lakeway.workspace import checkpoint

SEARCHES_PER_BATCH = 256
# Batches are smaller where each search may report on every vertex of its cell.
WIDE_SEARCHES_PER_BATCH = 64
# The fewest and the most.
BATCHES_PER_TASK = (1, 32)

LEGS_TYPE = (
    "array<struct<cell: bigint, entry: bigint, exit: bigint, exit_cost: double>>"
)
_LABEL_COLUMNS = """
    search bigint, vertex bigint, cost double, estimate double, origin bigint, cell bigint, entry bigint,
    open boolean, wanted boolean"""
_PATH_COLUMNS = f"legs {LEGS_TYPE}, steps array<struct<vertex: bigint, edge: bigint, cost: double, agg_cost: double>>"


def sweep_cells(
    graph: CellGraph,
    seeds: DataFrame,
    targets: DataFrame | None = None,
    slack: float = 0.0,
    effort: Accumulator | None = None,
) -> DataFrame:
    """Carry each seed through its cell. ``seeds`` is read twice, so it should be cheap.

    Seeds and targets have a ``cell``, a ``search`` and a ``vertex``. Seeds also have a ``cost`` and an
    ``origin`` to pass on, and may give their search these settings:

    * ``limit``: the cost from which labels are of no use.
    * ``target_count``: its targets in all cells. Without it, they are taken to lie in this one.
    * ``horizon``: the estimate from which labels may be left for a later pass.
    * ``goal``: the least of each of the graph's marks among its targets, to steer by.
    * ``xmin``, ``xmax``, ``ymin``, ``ymax``: a box to stay in, on a graph annotated with ``x`` and ``y``.

    Returns the ``open`` labels, which are at shared vertices or were left for later, and the ``wanted`` ones,
    at targets and vertices so annotated. Each has the seed vertex it came from as ``entry``, and as ``estimate``
    a lower bound on any path through it to a target. Seeds with ``legs`` pass those on, and their targets get
    the ``steps`` within the cell. The number of labels that were expanded is added to ``effort``.
    """

    def labels(chunk: LabelChunk) -> pa.Table:
        if effort is not None:
            effort.add(chunk.expanded)
        return chunk.labels()

    work = seeds
    if targets is not None:
        goals = targets.selectExpr("cell", "search", "vertex", "vertex AS origin")
        work = seeds.unionByName(goals, allowMissingColumns=True)
    arcs = (
        graph.arcs if graph.overlay is None else graph.arcs.unionByName(graph.overlay)
    )
    columns = (
        f"{_LABEL_COLUMNS}, {_PATH_COLUMNS}"
        if "legs" in seeds.columns
        else _LABEL_COLUMNS
    )
    return _relax_cells_in_batches(
        arcs if "goal" in seeds.columns else arcs.drop("marks"),
        seeds,
        work,
        slack,
        labels,
        columns,
    )


def find_crossing_arcs(graph: CellGraph) -> DataFrame:
    """The ``cell``, ``edge`` and ``tail`` of the arcs on least-cost paths between a cell's shared vertices."""
    borders = graph.members.filter("shared")
    seeds = borders.selectExpr(
        "cell", "vertex AS search", "vertex", "0D AS cost", "vertex AS origin"
    )
    columns = "cell bigint, edge bigint, tail bigint"
    return _relax_cells_in_batches(
        graph.arcs, seeds, seeds, 0.0, LabelChunk.arcs_to_borders, columns
    ).distinct()


def _relax_cells_in_batches(
    arcs: DataFrame,
    seeds: DataFrame,
    work: DataFrame,
    slack: float,
    report: Callable[[LabelChunk], pa.Table],
    columns: str,
) -> DataFrame:
    """Relax the cells that have seeds. A busy one is copied for each batch of its searches, so no task overflows."""
    batch_size = (
        WIDE_SEARCHES_PER_BATCH if "wanted" in arcs.columns else SEARCHES_PER_BATCH
    )
    per_cell = expr(
        f"1 + int(approx_count_distinct(search, 0.1) DIV {batch_size}) AS batches"
    )
    batches = checkpoint(seeds.groupBy("cell").agg(per_cell), total=F.sum("batches"))
    work = work.join(batches.lookup, "cell").withColumn(
        "batch", expr("pmod(hash(search), batches)")
    )
    arcs = arcs.join(batches.lookup, "cell").withColumn(
        "batch", expr("explode(sequence(0, batches - 1))")
    )

    # The groups are small in bytes but not in work, so they are dealt out in turn, not coalesced by size.
    tasks = task_count(
        seeds.sparkSession, batches.metrics["total"] or 0, *BATCHES_PER_TASK
    )

    def grouped(rows: DataFrame):
        # Fresh aliases tell the two sides apart when both derive from the same table.
        kept = [
            f"`{name}` AS `{name}`"
            for name in rows.columns
            if name not in ("batches", "tail_shared")
        ]
        dealt = rows.selectExpr(
            *kept, f"(pmod(hash(cell), {tasks}) + batch) % {tasks} AS task"
        )
        return dealt.repartitionById(tasks, "task").groupBy("task", "cell", "batch")

    def relax(work_rows: pa.Table, arc_rows: pa.Table) -> pa.Table:
        reports = [report(chunk) for chunk in relax_cell(work_rows, arc_rows, slack)]
        return pa.concat_tables(reports) if reports else pa.table({})

    return grouped(work).cogroup(grouped(arcs)).applyInArrow(relax, columns)
