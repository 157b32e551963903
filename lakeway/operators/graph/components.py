"""Connected components by repeated local contraction.

Each task finds the local components of a bounded partition of the links. Vertices that appear in several
partitions link those components, and the process repeats on the much smaller component graph (Lattanzi et al.,
2011). Representatives are chosen by a new pseudo-random priority at every level, which shrinks any graph
geometrically (Łącki et al., 2018), so the number of levels does not depend on the graph's diameter.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_size, coalesce, collect_set, count

from lakeway.parallel import task_count
from lakeway.workspace import MaterializedResult, checkpoint, write_scratch

LINKS_PER_TASK = 200_000
_MIN_LINKS_PER_TASK = 2_000
# Vertex IDs are bucketed into ranges of this size. Links between the same two buckets go to the same task.
_RUN_LENGTH = 512


def _merge_locally(links: pa.Table) -> pa.Table:
    """Map each vertex in ``links`` to the vertex with the lowest priority value in its local component."""
    source, target, source_priority, target_priority = map(
        np.asarray, links.drop_columns("share")
    )
    vertices, first_idx, endpoints = np.unique(
        np.concatenate([source, target]), return_index=True, return_inverse=True
    )
    by_priority = np.argsort(
        np.concatenate([source_priority, target_priority])[first_idx], kind="stable"
    )
    left, right = np.split(np.argsort(by_priority)[endpoints], 2)

    root = np.arange(len(vertices))
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    vertices = vertices[by_priority]
    return pa.table({"vertex": vertices, "component": vertices[root]})


def connected_components(
    links: MaterializedResult, links_per_task: int = LINKS_PER_TASK
) -> MaterializedResult:
    """Return the ``component`` of every ``vertex`` in ``links``, ignoring direction.

    ``links`` has the bigint columns ``source`` and ``target``. A component is identified by one of its
    vertices. Contraction is fastest when linked vertices have nearby IDs. ``links_per_task``
    bounds task memory and does not affect results.
    """
    levels = []
    while True:
        local_components = _find_local_components(links, len(levels), links_per_task)
        # A vertex belongs to at most one local component per task.
        memberships = local_components.groupBy("vertex").agg(
            collect_set("component").alias("met")
        )
        level = checkpoint(
            memberships.withColumn("component", array_min("met")),
            widest=F.max(array_size("met")),
        )
        levels.append(level)
        if (level.metrics["widest"] or 1) == 1:
            break
        component_links = level.frame.selectExpr(
            "explode(met) AS source", "component AS target"
        )
        links = write_scratch(component_links.filter("source <> target").distinct())

    top_level = levels.pop()
    labels = replace(top_level, frame=top_level.frame.drop("met"))
    for level in reversed(levels):
        merged = level.frame.join(
            labels.lookup.toDF("component", "merged"), "component", "left"
        )
        labels = checkpoint(
            merged.selectExpr("vertex", "coalesce(merged, component) AS component")
        )
    return labels


def _find_local_components(
    links: MaterializedResult, level: int, links_per_task: int
) -> DataFrame:
    """Find components within each hash partition of the links. Hashing both endpoints avoids skew from hubs."""
    num_partitions = task_count(
        links.frame.sparkSession, links.rows, _MIN_LINKS_PER_TASK, links_per_task
    )
    bucket_size = min(_RUN_LENGTH, math.isqrt(links_per_task))
    partitioned_links = links.frame.selectExpr(
        "source",
        "target",
        f"xxhash64(source, {level}) AS source_priority",
        f"xxhash64(target, {level}) AS target_priority",
        f"pmod(xxhash64(source div {bucket_size}, target div {bucket_size}, {level}), {num_partitions}) AS share",
    )
    return partitioned_links.groupBy("share").applyInArrow(
        _merge_locally, "vertex bigint, component bigint"
    )


def name_components(
    vertices: DataFrame, labels: DataFrame, id_col: str, name_col: str
) -> DataFrame:
    """Return each vertex's ``name_col``, its ``component`` (the minimum name in it) and the ``component_size``.

    ``labels`` maps the vertex IDs in ``id_col`` to components. Unlabelled vertices form singleton components.
    """
    labelled_vertices = vertices.join(
        labels.toDF(id_col, "group"), id_col, "left"
    ).select(name_col, coalesce("group", id_col).alias("group"))
    # Checkpoint first so the join is a broadcast or a plain shuffle, where a giant component's skewed partition can be split.
    summaries = checkpoint(
        labelled_vertices.groupBy("group").agg(
            F.min(name_col).alias("component"), count("*").alias("component_size")
        )
    )
    return labelled_vertices.join(summaries.lookup, "group").drop("group")
