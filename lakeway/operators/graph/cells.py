"""Partition a weighted directed graph into cells that each fit in one task.

Searching a whole cell between shuffles makes the shuffle count scale with the number of cells a path
crosses rather than its number of edges (Tian et al., 2013). Each connected component is split into
contiguous edge ranges, and a vertex with edges in several cells is shared between them, so even a
high-degree vertex cannot overfill a cell. Cell size bounds task memory and does not affect path costs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, expr, lit, row_number

from lakeway.operators.graph.components import connected_components
from lakeway.operators.numbering import number_rows
from lakeway.parallel import run_concurrently
from lakeway.workspace import MaterializedResult, checkpoint

CELL_EDGES = 50_000
# Maximum size of a cell's halo (edges replicated from neighbouring cells), as a fraction of the cell size.
HALO_FRACTION = 0.25
_PATCHES_PER_CELL = 1000
_EDGE_COLUMNS = ("edge", "source", "target", "cost", "reverse_cost")


@dataclass(frozen=True)
class CellGraph:
    """The tables of a partitioned graph.

    * ``arcs``: ``cell``, ``edge``, ``tail``, ``head`` and ``cost``. ``copied`` flags halo arcs, while ``shared``
      and ``tail_shared`` flag a head or tail that the cell shares with another cell.
    * ``members``: ``vertex``, ``component``, ``shared`` and ``cell``, with one row per cell containing the vertex.
    * ``overlay``: the arcs needed to cross each cell, keyed by the bitwise complement of the cell ID.
    * ``marks``: each ``vertex`` with its landmark costs, ``marks``. Along any arc, these increase by at most its cost.

    ``overlay`` and ``marks`` are optional optimizations added by ``guidance.add_landmarks_and_overlay``.
    """

    arcs: DataFrame
    members: DataFrame
    overlay: DataFrame | None = None
    marks: DataFrame | None = None

    def annotated(self, properties: DataFrame) -> CellGraph:
        """Return the graph with ``properties`` (one row per ``vertex``) joined on each arc's head.

        The overlay is dropped because these properties are needed throughout a cell.
        """
        arcs = self.arcs.join(
            properties.withColumnRenamed("vertex", "head"), "head", "left"
        )
        return replace(self, arcs=checkpoint(arcs).frame, overlay=None)

    def mirrored(self) -> CellGraph:
        """Return a graph with the same cells and every arc reversed."""
        reversed_arcs = self.arcs.selectExpr(
            "cell",
            "edge",
            "head AS tail",
            "tail AS head",
            "cost",
            "copied",
            "tail_shared AS shared",
            "shared AS tail_shared",
        )
        return CellGraph(reversed_arcs, self.members)


def partition_graph(edges: DataFrame, cell_edges: int = CELL_EDGES) -> CellGraph:
    """Partition a table of ``edge``, ``source``, ``target``, ``cost`` and ``reverse_cost`` into cells.

    ``cost`` applies in the forward direction and ``reverse_cost`` in the backward direction; a negative,
    null or NaN value makes that direction impassable. Any bigint vertex IDs work, but cells are more
    compact and searches faster when nearby vertices have nearby IDs.
    """
    valid_edges = checkpoint(
        edges.selectExpr(
            "bigint(edge)",
            "bigint(source)",
            "bigint(target)",
            "double(cost)",
            "double(reverse_cost)",
        )
        .fillna(-1.0, ["cost", "reverse_cost"])
        .filter("source <> target AND (cost >= 0 OR reverse_cost >= 0)")
        .groupBy("source", "target", "cost", "reverse_cost")
        .agg(F.min("edge").alias("edge"))
    )
    assigned_edges = _assign_cells(valid_edges, cell_edges)
    vertex_cells = (
        _explode_endpoints(assigned_edges)
        .groupBy("vertex", "component")
        .agg(collect_set("cell").alias("cells"))
    )
    members = checkpoint(
        vertex_cells.selectExpr(
            "vertex", "component", "size(cells) AS homes", "explode(cells) AS cell"
        )
    )
    boundary_vertices = members.lookup.filter("homes > 1").drop("component")

    owned_edges = assigned_edges.withColumn("copied", lit(False))
    halo_edges = _build_halos(assigned_edges, boundary_vertices, cell_edges)
    all_edges = owned_edges.unionByName(halo_edges.withColumn("copied", lit(True)))
    for endpoint in ("source", "target"):
        all_edges = all_edges.join(
            boundary_vertices.toDF(endpoint, f"{endpoint}_homes", "cell"),
            [endpoint, "cell"],
            "left",
        )
    # Repartition by edge so that replicating a hot cell for its many search batches does not fall on one task.
    arcs = checkpoint(_edges_to_arcs(all_edges).repartition("edge"))
    return CellGraph(
        arcs.frame,
        members.lookup.selectExpr("vertex", "component", "homes > 1 AS shared", "cell"),
    )


def _assign_cells(edges: MaterializedResult, cell_edges: int) -> DataFrame:
    """Assign each edge a ``component``, a ``cell`` and a small ``patch`` within that cell.

    Edges are placed by their lower-degree endpoint, which keeps a hub's edges with its neighbours.
    """
    labels, degrees = run_concurrently(
        edges.frame.sparkSession,
        [
            lambda: connected_components(edges),
            lambda: checkpoint(
                _explode_endpoints(edges.frame).groupBy("vertex").count()
            ),
        ],
    )
    anchored_edges = (
        edges.frame.join(labels.lookup.toDF("source", "component"), "source")
        .join(degrees.lookup.toDF("source", "source_degree"), "source")
        .join(degrees.lookup.toDF("target", "target_degree"), "target")
        .selectExpr(
            *_EDGE_COLUMNS,
            "component",
            "if(target_degree < source_degree, target, source) AS anchor",
        )
    )
    numbered_edges = number_rows(
        anchored_edges, ["component", "anchor", "edge"], "position"
    ).frame
    component_offsets = checkpoint(
        numbered_edges.groupBy("component").agg(F.min("position").alias("start"))
    )
    return numbered_edges.join(component_offsets.lookup, "component").selectExpr(
        *_EDGE_COLUMNS,
        "component",
        f"position - (position - start) % {cell_edges} AS cell",
        f"position - (position - start) % {cell_edges} % {_edges_per_patch(cell_edges)} AS patch",
    )


def _build_halos(
    assigned_edges: DataFrame, boundary_vertices: DataFrame, cell_edges: int
) -> DataFrame:
    """Return each cell's halo: copies of the neighbouring patches with the most connections to it.

    A road along a cell boundary may cross it many times, and each crossing would cost a pass. A halo lets
    the cell resolve such detours locally. Halos only reduce the number of passes and do not affect results.
    """
    connection_counts = (
        _explode_endpoints(assigned_edges)
        .selectExpr("vertex", "patch", "cell AS home")
        .join(boundary_vertices.filter("homes = 2"), "vertex")
        .filter("cell <> home")
        .groupBy("cell", "patch")
        .count()
    )
    rank = row_number().over(Window.partitionBy("cell").orderBy(desc("count"), "patch"))
    max_patches = HALO_FRACTION * cell_edges / _edges_per_patch(cell_edges)
    halo_patches = (
        connection_counts.withColumn("rank", rank)
        .filter(col("rank") <= max_patches)
        .drop("count", "rank")
    )
    return assigned_edges.drop("cell").join(halo_patches, "patch")


def _edges_per_patch(cell_edges: int) -> int:
    return max(1, cell_edges // _PATCHES_PER_CELL)


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.withColumn("vertex", expr("explode(array(source, target))"))


def _edges_to_arcs(edges: DataFrame) -> DataFrame:
    directions = (
        f"""struct({tail} AS tail, {head} AS head, {cost} AS cost, copied AS copied,
            {head}_homes IS NOT NULL AS shared, {tail}_homes IS NOT NULL AS tail_shared)"""
        for tail, head, cost in (
            ("source", "target", "cost"),
            ("target", "source", "reverse_cost"),
        )
    )
    return edges.selectExpr(
        "cell", "edge", f"inline(array({', '.join(directions)}))"
    ).filter("cost >= 0")
