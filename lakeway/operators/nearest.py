"""An exact nearest-neighbour join of points to sites, by planar distance and without a search radius.

The sites are indexed in a tree of bounding boxes (a packed Hilbert R-tree, Kamel and Faloutsos, 1993),
with one row per node that lists its children. Query points are grouped into arrays ("packs") and traverse
the tree with one equi-join per level. Each point tracks ``reach``, the squared distance to the nearest site
seen so far, and children beyond that bound are pruned. The fanout is bounded, so the cost per point is about
the same in dense and sparse regions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
)

from lakeway.parallel import task_count
from lakeway.workspace import MaterializedResult, checkpoint

# A node has up to 2^8 children.
FANOUT_BITS = 8
# Minimum and maximum target pack size.
POINTS_PER_PACK = (2_000, 100_000)
_POINTS_PER_CHUNK = 512
_PACK_COLUMNS = "node bigint, points array<struct<x: double, y: double, reach: double>>"


@dataclass(frozen=True)
class SiteIndex:
    """A reusable spatial index for nearest-site joins.

    ``leaves`` lists the sites of each ``node``. ``branches`` lists the children of each ``node`` at each
    ``height`` from 1 to ``depth`` (the root). ``number`` and ``label`` are the output column names.
    """

    leaves: MaterializedResult
    branches: MaterializedResult
    depth: int
    number: str
    label: str

    @classmethod
    def build(
        cls,
        sites: DataFrame,
        number_col: str,
        label_col: str,
        fanout_bits: int = FANOUT_BITS,
    ) -> SiteIndex:
        """Build an index over ``sites``, which need a point ``geometry`` and unique ``number_col`` and ``label_col``.

        Ties are broken by label. Any bigint numbering gives correct results, but one from
        ``number_along_curve`` makes lookups fast.
        """
        # Deduplicate co-located sites: only the smallest label can match, and bounding boxes cannot separate them.
        distinct_sites = (
            sites.groupBy("geometry.x", "geometry.y")
            .agg(
                expr(
                    f"min(struct(`{label_col}` AS label, bigint(`{number_col}`) AS number)) AS first"
                )
            )
            .select("x", "y", "first.*")
        )
        by_leaf = distinct_sites.groupBy(
            shiftrightunsigned("number", fanout_bits).alias("node")
        )
        leaves = checkpoint(
            by_leaf.agg(
                expr(
                    "sort_array(collect_list(struct(label, number, x, y))) AS children"
                )
            ),
            differing_bits=expr("min(node) ^ max(node)"),
        )
        depth = max(
            1, -(-(leaves.metrics["differing_bits"] or 0).bit_length() // fanout_bits)
        )
        return cls(
            leaves,
            checkpoint(_build_branches(leaves.frame, depth, fanout_bits)),
            depth,
            number_col,
            label_col,
        )

    def nearest(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each point's ``keys`` with the nearest site's number, label, ``point`` and ``distance``.

        Non-key columns are null if ``geometry`` is null or the index is empty. Duplicate points are looked up once.
        """
        queries = checkpoint(
            points.selectExpr(*keys, "geometry.x AS _x", "geometry.y AS _y")
        )
        valid_points = queries.frame.filter("_x IS NOT NULL")
        null_points = queries.frame.filter("_x IS NULL")
        pack_id = pmod(
            F.hash("_x", "_y"),
            lit(task_count(points.sparkSession, queries.rows, *POINTS_PER_PACK)),
        )
        distinct_points = expr(
            "collect_set(struct(_x AS x, _y AS y, double('inf') AS reach)) AS points"
        )
        nearest_sites = self._descend(
            valid_points.groupBy(pack_id).agg(distinct_points).select("points")
        )
        # Checkpoint first, so the join is either a broadcast or a plain shuffle whose skewed keys can be split.
        matched = valid_points.join(
            checkpoint(nearest_sites).lookup, ["_x", "_y"], "left"
        )
        return matched.unionByName(null_points, allowMissingColumns=True).selectExpr(
            *keys,
            f"best.number AS `{self.number}`",
            f"best.label AS `{self.label}`",
            "if(best IS NULL, NULL, struct(best.x, best.y)) AS point",
            "sqrt(best.gap) AS distance",
        )

    def _descend(self, packs: DataFrame) -> DataFrame:
        """Traverse the tree and return the nearest site, as ``best``, for each point in ``packs``."""
        # The root has the same bounded fanout as any other node, so it fits in a scalar subquery.
        root = (
            self.branches.frame.filter(col("height") == self.depth)
            .select("children")
            .scalar()
        )
        packs = packs.withColumn("children", root).dropna(subset="children")
        for height in reversed(range(self.depth)):
            nodes = (
                self.branches.lookup.filter(col("height") == height)
                if height
                else self.leaves.lookup
            )
            packs = (
                packs.mapInArrow(_split_packs_by_child, _PACK_COLUMNS)
                .join(nodes, "node")
                .select("points", "children")
            )
        site_type = self.leaves.frame.schema[
            "children"
        ].dataType.elementType.simpleString()
        candidates = packs.mapInArrow(
            _find_nearest_in_leaves,
            f"_x double, _y double, gap double, site {site_type}",
        )
        return candidates.groupBy("_x", "_y").agg(
            expr("min(struct(gap, site.*)) AS best")
        )


def _iter_packs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.StructArray]]:
    """Yield each pack's points as (x, y, squared distance bound) rows, with the children of its current node."""
    for batch in batches:
        for points, children in zip(batch["points"], batch["children"]):
            yield np.column_stack(points.values.flatten()), children.values


def _iter_point_chunks(points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield chunks of x, y and squared distance bound as column vectors, for NumPy broadcasting against children."""
    for start in range(0, len(points), _POINTS_PER_CHUNK):
        yield points[start : start + _POINTS_PER_CHUNK].T[:, :, None]


def _split_packs_by_child(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each pack by child, sending a point to every child whose bounding box is within its distance bound."""
    for points, children in _iter_packs(batches):
        child = {name: children.field(name).to_numpy() for name in children.type.names}
        chunks = []
        for x, y, sq_bound in _iter_point_chunks(points):
            sq_bound = np.minimum(
                sq_bound,
                ((child["x"] - x) ** 2 + (child["y"] - y) ** 2).min(
                    axis=1, keepdims=True
                ),
            )
            sq_dist = (x.clip(child["xmin"], child["xmax"]) - x) ** 2 + (
                y.clip(child["ymin"], child["ymax"]) - y
            ) ** 2
            point_idx, child_idx = np.nonzero(sq_dist <= sq_bound)
            chunks.append(
                (
                    child["node"][child_idx],
                    x[point_idx, 0],
                    y[point_idx, 0],
                    sq_bound[point_idx, 0],
                )
            )
        node_ids, *fields = map(np.concatenate, zip(*chunks))
        order = np.argsort(node_ids)
        unique_node_ids, starts = np.unique(node_ids[order], return_index=True)
        entries = pa.StructArray.from_arrays(
            [field[order] for field in fields], ["x", "y", "reach"]
        )
        offsets = pa.array(np.append(starts, len(node_ids)), pa.int32())
        yield pa.record_batch(
            {
                "node": unique_node_ids,
                "points": pa.ListArray.from_arrays(offsets, entries),
            }
        )


def _find_nearest_in_leaves(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find each point's nearest site in its pack's leaf. Sites are sorted by label, so ties go to the smallest."""
    for points, sites in _iter_packs(batches):
        for x, y, sq_bound in _iter_point_chunks(points):
            sq_dists = (sites.field("x").to_numpy() - x) ** 2 + (
                sites.field("y").to_numpy() - y
            ) ** 2
            min_sq_dist = sq_dists.min(axis=1)
            matches = pa.record_batch(
                {
                    "_x": x[:, 0],
                    "_y": y[:, 0],
                    "gap": min_sq_dist,
                    "site": sites.take(sq_dists.argmin(axis=1)),
                }
            )
            yield matches.filter(min_sq_dist <= sq_bound[:, 0])


def _build_branches(leaves: DataFrame, depth: int, fanout_bits: int) -> DataFrame:
    """Build all internal nodes in one job.

    Each child holds its bounding box and, in ``x`` and ``y``, a representative site near its centre.
    """
    bound_aggs = [(axis, agg) for axis in "xy" for agg in ("min", "max")]
    boxes = leaves.selectExpr(
        "node AS leaf",
        "children[size(children) DIV 2] AS site",
        *(f"array_{agg}(children.{axis}) AS {axis}{agg}" for axis, agg in bound_aggs),
        f"explode(sequence(0, {(depth - 1) * fanout_bits}, {fanout_bits})) AS shift",
    )
    central_site_sql = "min_by(site, leaf ^ shiftright(shiftleft(1L, shift), 1))"
    return (
        boxes.groupBy("shift", expr("shiftrightunsigned(leaf, shift) AS node"))
        .agg(
            *(expr(f"{central_site_sql}.{axis} AS {axis}") for axis in "xy"),
            *(expr(f"{agg}({axis}{agg}) AS {axis}{agg}") for axis, agg in bound_aggs),
        )
        .select(
            expr(f"int(shift / {fanout_bits}) + 1 AS height"),
            struct("*").dropFields("shift").alias("child"),
        )
        .groupBy("height", shiftrightunsigned("child.node", fanout_bits).alias("node"))
        .agg(collect_list("child").alias("children"))
    )
