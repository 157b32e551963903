"""A contraction hierarchy (Geisberger et al., 2008), built and searched cell by cell.

At ``level`` n, vertices whose IDs differ only in their lowest n bits form a cell. Each cell contracts most of its
vertices and promotes only the shortcuts between its boundary vertices and major junctions to the next level. Every
shortest path then has an equal-cost equivalent made of an upward path followed by a downward path. A search
therefore visits one cell per level, regardless of distance, and never revisits a cell.

Results are correct for any bigint vertex IDs. Cells stay small when nearby vertices have nearby IDs, because
their size then scales with a region's boundary rather than its area.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    inline,
    lit,
    shiftrightunsigned,
)

from lakeway.operators.graph.cells import CELL_EDGES
from lakeway.operators.graph.contraction import (
    ARC_DTYPE,
    GROUND,
    UNCONTRACTED,
    LABEL_DTYPE,
    search_cell_upward,
    contract_cell,
)
from lakeway.operators.graph.search import MAX_PASSES, SearchNotConvergedError
from lakeway.parallel import task_count
from lakeway.workspace import (
    ScratchTable,
    checkpoint,
    read_scratch_tables,
    write_scratch,
)

# A cell is made of four cells of the level below.
LEVEL_BITS = 2
SEARCHES_PER_BATCH = 1024
SOURCES_PER_BLOCK = 256
# Per-task limits, as (min, max).
CELLS_PER_TASK = (1, 8)
LABEL_MATCHES_PER_TASK = (100_000, 4_000_000)
_ARCS_PER_ROW = 2048
_PROMOTED_ARC_COLUMNS = {
    "tail": "bigint",
    "head": "bigint",
    "cost": "double",
    "ref": "bigint",
    "level": "int",
    "hops": "int",
}


@dataclass(frozen=True)
class ContractionHierarchy:
    """A contraction hierarchy stored by ``level`` and ``cell``.

    Each row of ``cells`` holds a chunk of ``arcs`` as packed ``ARC_DTYPE`` records, starting at index ``first``.
    """

    cells: DataFrame
    levels: tuple[int, ...]

    def visit(
        self,
        level: int,
        work: DataFrame,
        batches: ScratchTable,
        batch_fn: Callable[[pa.Table, np.ndarray], pa.Table],
        sides: int = 1,
    ) -> DataFrame:
        """Apply ``batch_fn`` to each ``cell`` and ``batch`` group of ``work``, with a copy of that cell's arcs.

        Each cell is replicated ``sides`` times its count in ``batches``. ``batch_fn`` must return the columns of
        ``work`` other than ``cell`` and ``batch``.
        """
        replicas = self.cells.filter(col("level") == level).join(batches.lookup, "cell")
        replicas = replicas.selectExpr(
            "cell",
            "first",
            "arcs",
            f"explode(sequence(0, {sides} * batches - 1)) AS batch",
        )

        def process_group(rows: pa.Table, packed_arcs: pa.Table) -> pa.Table:
            rows = rows.drop_columns(["task", "cell", "batch"])
            arcs = np.frombuffer(
                b"".join(packed_arcs.sort_by("first")["arcs"].to_pylist()), ARC_DTYPE
            )
            return batch_fn(rows, arcs) if len(rows) and len(arcs) else rows

        num_groups = sides * (batches.metrics["total"] or 0)
        return _cogroup(work, replicas, num_groups).applyInArrow(
            process_group, work.drop("cell", "batch").schema.toNullable()
        )


def cell_of(vertex: str, level: int) -> Column:
    """Return the vertex's cell ID at ``level``. The highest level has a single cell."""
    return (shiftrightunsigned(vertex, level) if level < 64 else col(vertex) * 0).alias(
        "cell"
    )


def count_batches(cells: DataFrame, batch_size: int) -> ScratchTable:
    """Count the ``batches`` needed for the rows of each ``cell``, recording their sum in the ``total`` metric."""
    batch_counts = cells.groupBy("cell").agg(
        expr(f"int(ceil(count(*) / {batch_size})) AS batches")
    )
    return write_scratch(batch_counts, total=F.sum("batches"))


def _cogroup(left: DataFrame, right: DataFrame, num_groups: int):
    """Cogroup two DataFrames by cell and batch.

    Groups are small but compute-heavy, so they are assigned to partitions round-robin instead of coalesced by size.
    """
    num_tasks = task_count(left.sparkSession, num_groups, *CELLS_PER_TASK)

    def partition_and_group(rows: DataFrame):
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same table.
        aliased_columns = (f"`{name}` AS `{name}`" for name in rows.columns)
        assigned_rows = rows.selectExpr(
            *aliased_columns,
            f"int((cell % {num_tasks} * 7919 + batch) % {num_tasks}) AS task",
        )
        return assigned_rows.repartitionById(num_tasks, "task").groupBy(
            "task", "cell", "batch"
        )

    return partition_and_group(left).cogroup(partition_and_group(right))


def build_hierarchy(
    edges: DataFrame, cell_edges: int = CELL_EDGES
) -> ContractionHierarchy:
    """Build a contraction hierarchy from an edge table with the schema that ``cells.partition_graph`` expects.

    Cells at the lowest level have at most ``cell_edges / 2`` vertices. This limit does not affect shortest-path costs.
    """
    base_level = max(1, cell_edges.bit_length() - 2)
    levels_above_base = f"int(ceil(greatest(length(bin(source ^ target)) - {base_level}, 0) / {LEVEL_BITS}))"
    directions = "array(struct(source AS tail, target AS head, cost), (target AS tail, source AS head, back AS cost))"
    cast_exprs = (
        "bigint(edge)",
        "bigint(source)",
        "bigint(target)",
        "double(cost)",
        "double(reverse_cost) AS back",
    )
    original_arcs = write_scratch(
        edges.selectExpr(*cast_exprs)
        .selectExpr(
            f"inline({directions})",
            "edge AS ref",
            f"{base_level} + {LEVEL_BITS} * {levels_above_base} AS enters",
        )
        .filter("tail <> head AND cost >= 0 AND cost < double('inf')")
        .withColumns({"level": lit(GROUND), "hops": lit(1)}),
        levels=collect_set("enters"),
    )
    levels = tuple(sorted(original_arcs.metrics["levels"] or [base_level]))
    level_tables = []
    promoted_fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _PROMOTED_ARC_COLUMNS.items()
    )
    schema = (
        f"cell bigint, first bigint, arcs binary, kept array<struct<{promoted_fields}>>"
    )
    for level in levels:
        arcs = original_arcs.frame.filter(col("enters") == level).select(
            *_PROMOTED_ARC_COLUMNS
        )
        if level_tables:
            arcs = arcs.union(level_tables[-1].frame.select(inline("kept")))
        higher_level_arcs = original_arcs.frame.filter(col("enters") > level)
        boundary_vertices = higher_level_arcs.selectExpr(
            "explode(array(tail, head)) AS tail"
        ).distinct()
        arcs, boundary_vertices = (
            rows.select("*", cell_of("tail", level), lit(0).alias("batch"))
            for rows in (arcs, boundary_vertices)
        )
        cells = _cogroup(
            arcs, boundary_vertices, arcs.select("cell").distinct().count()
        )
        contracted = cells.applyInArrow(_make_level_contractor(level), schema)
        level_tables.append(write_scratch(contracted.withColumn("level", lit(level))))
    original_arcs.release()
    return ContractionHierarchy(read_scratch_tables(level_tables).drop("kept"), levels)


def _make_level_contractor(level: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda rows, boundary_vertices: _contracted(rows, boundary_vertices, level)


def _contracted(rows: pa.Table, boundary_vertices: pa.Table, level: int) -> pa.Table:
    """Contract a cell and return its packed arcs. Arcs promoted to the next level are also listed in ``kept``."""
    input_arcs = np.zeros(len(rows), ARC_DTYPE)
    for name in _PROMOTED_ARC_COLUMNS:
        input_arcs[name] = rows[name].to_numpy()
    arcs = (
        contract_cell(input_arcs, boundary_vertices["tail"].to_numpy())
        if len(input_arcs)
        else input_arcs
    )
    if not len(arcs):
        return pa.table({})
    chunk_starts = np.arange(0, len(arcs), _ARCS_PER_ROW)
    promoted_idx = np.flatnonzero(
        (arcs["tail_round"] == UNCONTRACTED) & (arcs["head_round"] == UNCONTRACTED)
    )
    promoted_arcs = arcs[promoted_idx]
    promoted_arcs["level"], promoted_arcs["ref"] = level, promoted_idx
    promoted_structs = pa.StructArray.from_arrays(
        [promoted_arcs[name].copy() for name in _PROMOTED_ARC_COLUMNS],
        list(_PROMOTED_ARC_COLUMNS),
    )
    offsets = pa.array(
        np.append(np.searchsorted(promoted_idx, chunk_starts), len(promoted_idx)),
        pa.int32(),
    )
    return pa.table(
        {
            "cell": pa.repeat(rows["cell"][0], len(chunk_starts)),
            "first": chunk_starts,
            "arcs": [chunk.tobytes() for chunk in np.split(arcs, chunk_starts[1:])],
            "kept": pa.ListArray.from_arrays(offsets, promoted_structs),
        }
    )


def search_upward(
    hierarchy: ContractionHierarchy,
    sources: DataFrame,
    targets: DataFrame,
    max_passes: int = MAX_PASSES,
) -> ScratchTable:
    """Run upward searches: forward from ``sources`` and ``backward`` from ``targets``.

    Both inputs have a single vertex column. Each ``search`` is identified by its start vertex, and its ``labels``
    are packed ``LABEL_DTYPE`` records sorted by vertex.
    """
    if len(hierarchy.levels) > max_passes:
        raise SearchNotConvergedError(
            f"The searches need {len(hierarchy.levels)} passes, not {max_passes}."
        )
    seeds = (
        sources.select("*", lit(False))
        .union(targets.select("*", lit(True)))
        .toDF("search", "backward")
    )
    schema = "search bigint, backward boolean, labels binary"
    state = write_scratch(seeds.dropna().distinct().mapInArrow(_init_labels, schema))
    for level in hierarchy.levels:
        previous = state
        state = write_scratch(_search_level(hierarchy, level, state.frame))
        previous.release()
    return state


def _init_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        search, labels = batch["search"].cast(pa.int64()), np.zeros(
            len(batch), LABEL_DTYPE
        )
        labels["vertex"] = labels["parent"] = search.to_numpy()
        packed_labels = pa.array([label.tobytes() for label in labels], pa.binary())
        yield pa.record_batch(
            {"search": search, "backward": batch["backward"], "labels": packed_labels}
        )


def _search_level(
    hierarchy: ContractionHierarchy, level: int, searches: DataFrame
) -> DataFrame:
    def search_batch(rows: pa.Table, arcs: np.ndarray) -> pa.Table:
        input_labels = [
            np.frombuffer(labels, LABEL_DTYPE) for labels in rows["labels"].to_pylist()
        ]
        updated_labels = search_cell_upward(
            arcs, level, input_labels, rows["backward"][0].as_py()
        )
        return rows.drop_columns("labels").append_column(
            "labels", pa.array([labels.tobytes() for labels in updated_labels])
        )

    cell_searches = searches.select("*", cell_of("search", level))
    batches = count_batches(cell_searches, SEARCHES_PER_BATCH)
    batch_id = expr("2 * pmod(hash(search), batches) + int(backward)")
    work = (
        cell_searches.join(batches.lookup, "cell")
        .withColumn("batch", batch_id)
        .drop("batches")
    )
    return hierarchy.visit(level, work, batches, search_batch, sides=2)


def compute_cost_matrix(
    hierarchy: ContractionHierarchy,
    sources: DataFrame,
    targets: DataFrame,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Return the shortest-path ``cost`` from every ``source`` to every reachable ``target``, including itself.

    Both inputs have a single vertex column. Forward and backward labels are joined on vertex (Knopp et al., 2007).
    The join is skewed towards a few vertices, so the join key is salted by splitting their sources into blocks.
    """
    searches = search_upward(hierarchy, sources, targets, max_passes)
    schema = "search bigint, backward boolean, vertex bigint, cost double"
    labels = write_scratch(searches.frame.mapInArrow(_unpack_labels, schema))
    searches.release()
    forward_labels = labels.frame.filter("NOT backward").selectExpr(
        "search AS source", "vertex", "cost AS ascent"
    )
    backward_labels = labels.frame.filter("backward").selectExpr(
        "search AS target", "vertex", "cost AS descent"
    )
    label_counts = labels.frame.groupBy("vertex").agg(
        expr("count_if(NOT backward) AS n"), expr("count_if(backward) AS m")
    )
    meeting_vertices = checkpoint(
        label_counts.filter("n > 0 AND m > 0"), pairs=expr("sum(n * m)")
    )
    block_counts = meeting_vertices.lookup.selectExpr(
        "vertex", f"int(ceil(n / {SOURCES_PER_BLOCK})) AS blocks"
    )
    forward_labels = forward_labels.join(block_counts, "vertex").withColumn(
        "block", expr("pmod(hash(source), blocks)")
    )
    backward_labels = backward_labels.join(block_counts, "vertex").withColumn(
        "block", expr("explode(sequence(0, blocks - 1))")
    )
    join_keys = ["vertex", "block"]
    num_tasks = task_count(
        sources.sparkSession,
        meeting_vertices.metrics["pairs"] or 0,
        *LABEL_MATCHES_PER_TASK,
    )
    joined = forward_labels.repartition(num_tasks, *join_keys).join(
        backward_labels.repartition(num_tasks, *join_keys).hint("shuffle_merge"),
        join_keys,
    )
    return joined.groupBy("source", "target").agg(expr("min(ascent + descent) AS cost"))


def _unpack_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed_labels = batch["labels"].to_pylist()
        labels = np.frombuffer(b"".join(packed_labels), LABEL_DTYPE)
        row_idx = np.repeat(
            np.arange(len(packed_labels)),
            [len(value) // LABEL_DTYPE.itemsize for value in packed_labels],
        )
        search_columns = {
            name: batch[name].take(row_idx) for name in ("search", "backward")
        }
        yield pa.record_batch(
            search_columns | {name: labels[name].copy() for name in ("vertex", "cost")}
        )
