"""Least-cost path queries on a contraction hierarchy. Paths are found as shortcuts, then unpacked level by level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lakeway.operators.graph.contraction import GROUND, LABEL_DTYPE
from lakeway.operators.graph.hierarchy import (
    ContractionHierarchy,
    cell_of,
    search_upward,
    count_batches,
)
from lakeway.operators.graph.paths import STEPS_WITHOUT_LOOPS
from lakeway.operators.graph.search import MAX_PASSES
from lakeway.workspace import (
    ScratchTable,
    checkpoint,
    read_scratch_tables,
    write_scratch,
)

PARTS_PER_BATCH = 20_000

# Schema of a path part. It starts at ``vertex``, after ``position`` edges with cumulative cost ``agg_cost``.
_PART_COLUMNS = """
    source bigint, target bigint, total double, position bigint, agg_cost double, vertex bigint, cost double,
    level int, ref bigint"""


def compute_pair_costs(
    hierarchy: ContractionHierarchy, pairs: DataFrame, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return ``source``, ``target`` and minimum ``cost`` for each distinct connected pair, excluding self-pairs."""
    parts = _find_packed_paths(hierarchy, pairs, max_passes).frame
    return parts.filter("position = 0").selectExpr("source", "target", "total AS cost")


def compute_pair_paths(
    hierarchy: ContractionHierarchy, pairs: DataFrame, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return the result of ``compute_pair_costs`` plus the ``steps`` column described in ``paths.shortest_paths``."""
    parts = [_find_packed_paths(hierarchy, pairs, max_passes)]
    for level in reversed(hierarchy.levels):
        level_parts = (
            read_scratch_tables(parts)
            .filter(col("level") == level)
            .select("*", cell_of("vertex", level))
        )
        batches = count_batches(level_parts, PARTS_PER_BATCH)
        if batches.rows:
            work = level_parts.join(batches.lookup, "cell").withColumn(
                "batch", expr("pmod(hash(source, target), batches)")
            )
            parts.append(
                write_scratch(
                    hierarchy.visit(
                        level, work.drop("batches"), batches, _unpack_shortcuts
                    )
                )
            )
    step = "named_struct('vertex', vertex, 'edge', ref, 'cost', cost, 'agg_cost', agg_cost)"
    last_step = "named_struct('vertex', target, 'edge', bigint(NULL), 'cost', 0D, 'agg_cost', total)"
    sorted_steps = f"sort_array(collect_list(struct(position, {step} AS step))).step"
    return (
        read_scratch_tables(parts)
        .filter(col("level") == GROUND)
        .groupBy("source", "target", "total")
        .agg(expr(f"array_append({sorted_steps}, {last_step}) AS steps"))
        .selectExpr(
            "source", "target", "total AS cost", f"{STEPS_WITHOUT_LOOPS} AS steps"
        )
    )


def _find_packed_paths(
    hierarchy: ContractionHierarchy, pairs: DataFrame, max_passes: int
) -> ScratchTable:
    """Find each pair's packed path by joining its forward and backward searches at the minimum-cost meeting vertex."""
    unique_pairs = checkpoint(
        pairs.select("source", "target").filter("source <> target").distinct()
    ).frame
    searches = search_upward(
        hierarchy,
        unique_pairs.select("source"),
        unique_pairs.select("target"),
        max_passes,
    )
    forward = searches.frame.filter("NOT backward").selectExpr(
        "search AS source", "labels AS ascent"
    )
    backward = searches.frame.filter("backward").selectExpr(
        "search AS target", "labels AS descent"
    )
    parts = write_scratch(
        unique_pairs.join(forward, "source")
        .join(backward, "target")
        .mapInArrow(_merge_bidirectional_searches, _PART_COLUMNS)
    )
    searches.release()
    return parts


def _backtrack_labels(labels: np.ndarray, start_idx: int) -> np.ndarray:
    """Return the labels along the parent pointers from ``start_idx`` back to the root of the search."""
    parents = np.searchsorted(labels["vertex"], labels["parent"])
    path_indices = [start_idx]
    while parents[path_indices[-1]] != path_indices[-1]:
        path_indices.append(parents[path_indices[-1]])
    return labels[path_indices]


def _merge_bidirectional_searches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, paths = [], []
        for row_idx, serialized in enumerate(zip(batch["ascent"], batch["descent"])):
            forward, backward = (
                np.frombuffer(labels.as_buffer(), LABEL_DTYPE) for labels in serialized
            )
            _, fwd_idx, bwd_idx = np.intersect1d(
                forward["vertex"], backward["vertex"], return_indices=True
            )
            if not len(fwd_idx):
                continue
            best = np.argmin(forward["cost"][fwd_idx] + backward["cost"][bwd_idx])
            up, down = _backtrack_labels(forward, fwd_idx[best])[
                ::-1
            ], _backtrack_labels(backward, bwd_idx[best])
            total_cost, total_hops = (
                up[name][-1] + down[name][0] for name in ("cost", "hops")
            )
            row_indices.append(np.full(len(up) + len(down) - 2, row_idx))
            paths.append(
                {
                    "total": np.full(len(row_indices[-1]), total_cost),
                    "position": np.append(
                        up["hops"][:-1], total_hops - down["hops"][:-1]
                    ).astype(np.int64),
                    "agg_cost": np.append(up["cost"], total_cost - down["cost"][1:])[
                        :-1
                    ],
                    "vertex": np.append(up["vertex"][:-1], down["vertex"][:-1]),
                    "cost": np.append(np.diff(up["cost"]), -np.diff(down["cost"])),
                    "level": np.append(up["level"][1:], down["level"][:-1]),
                    "ref": np.append(up["ref"][1:], down["ref"][:-1]).astype(np.int64),
                }
            )
        if paths:
            endpoints = {
                name: batch[name].take(np.concatenate(row_indices))
                for name in ("source", "target")
            }
            yield pa.record_batch(
                endpoints
                | {
                    name: np.concatenate([path[name] for path in paths])
                    for name in paths[0]
                }
            )


def _unpack_shortcuts(parts: pa.Table, arcs: np.ndarray) -> pa.Table:
    """Repeatedly replace each shortcut in one cell with its two child arcs until only lower-level arcs remain."""
    pending = [
        np.arange(len(parts)),
        *(parts[name].to_numpy() for name in ("ref", "position", "agg_cost")),
    ]
    unpacked = []
    while len(pending[0]):
        is_leaf = arcs["first"][pending[1]] < 0
        unpacked.append([column[is_leaf] for column in pending])
        row_idx, arc, position, agg_cost = (column[~is_leaf] for column in pending)
        first_child = arcs["first"][arc]
        pending = [
            np.append(row_idx, row_idx),
            np.append(first_child, arcs["second"][arc]),
            np.append(position, position + arcs["hops"][first_child]),
            np.append(agg_cost, agg_cost + arcs["cost"][first_child]),
        ]
    row_idx, arc, position, agg_cost = map(np.concatenate, zip(*unpacked))
    path_columns = {
        name: parts[name].take(row_idx) for name in ("source", "target", "total")
    }
    start_columns = {
        "position": position,
        "agg_cost": agg_cost,
        "vertex": arcs["tail"][arc],
    }
    return pa.table(
        path_columns
        | start_columns
        | {name: arcs[name][arc] for name in ("cost", "level", "ref")}
    )
