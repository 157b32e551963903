"""Strongly connected components: groups of mutually reachable vertices.

Vertices joined by bidirectional edges are contracted first, which greatly shrinks a road network. Two steps
then alternate until all vertices are resolved. First, each cell resolves the vertices that cannot lie on a
cycle through its border. Second, the remaining vertices are coloured by the minimum random priority that
reaches them and the minimum that they reach (Orzan, 2004). The two are equal exactly for the vertices in that
priority's own component, and all vertices of a component have the same pair.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial, reduce
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, isnull, lit, xxhash64

from lakeway.operators.graph.cells import CELL_EDGES, CellGraph, partition_graph
from lakeway.operators.graph.components import connected_components
from lakeway.operators.graph.search import least_costs
from lakeway.operators.numbering import number_rows
from lakeway.parallel import run_concurrently
from lakeway.workspace import MaterializedResult, checkpoint, write_scratch

_EXTERNAL_VERTEX = "outside"


def strong_components(edges: DataFrame, cell_edges: int = CELL_EDGES) -> DataFrame:
    """Map each ``vertex`` to its ``component``, identified by a member vertex. Omitted vertices are singletons.

    ``edges`` has ``source``, ``target``, ``cost`` and ``reverse_cost``; a negative cost makes a direction impassable.
    """
    edges = checkpoint(
        edges.selectExpr(
            "source", "target", "cost >= 0 AS forward", "reverse_cost >= 0 AS backward"
        )
    ).frame
    blocks = connected_components(checkpoint(edges.filter("forward AND backward")))
    contracted_arcs = (
        edges.filter("(forward IS TRUE) <> (backward IS TRUE)")
        .selectExpr(
            "if(forward, source, target) AS tail", "if(forward, target, source) AS head"
        )
        .join(blocks.lookup.toDF("tail", "tail_block"), "tail", "left")
        .join(blocks.lookup.toDF("head", "head_block"), "head", "left")
        .selectExpr(
            "coalesce(tail_block, tail) AS source",
            "coalesce(head_block, head) AS target",
        )
        .distinct()
    )
    block_components = checkpoint(
        _find_components_from_arcs(checkpoint(contracted_arcs), cell_edges)
    )
    return (
        blocks.frame.join(
            block_components.lookup.toDF("component", "merged"), "component", "left"
        )
        .filter("vertex <> component")
        .selectExpr("vertex", "coalesce(merged, component) AS component")
        .unionByName(block_components.frame)
    )


def _find_components_from_arcs(arcs: MaterializedResult, cell_edges: int) -> DataFrame:
    """Return the strongly connected components of a table of arcs from ``source`` to ``target``."""
    resolved = []
    while True:
        zero_cost_edges = arcs.frame.selectExpr(
            "*", "xxhash64(source, target) AS edge", "0D AS cost", "-1D AS reverse_cost"
        )
        graph = partition_graph(zero_cost_edges, cell_edges)
        arcs_by_cell = graph.arcs.filter("NOT copied").groupBy("cell")
        local_sccs = checkpoint(
            arcs_by_cell.applyInArrow(
                _find_local_components, "vertex bigint, component bigint"
            ),
            unsettled=count_if(isnull("component")),
        )
        resolved.append(local_sccs.frame.dropna())
        if not local_sccs.metrics["unsettled"]:
            return reduce(DataFrame.unionByName, resolved)

        colours = _colour_vertices(
            graph,
            local_sccs.frame.filter("component IS NULL").select("vertex").distinct(),
            len(resolved),
        )
        resolved.append(
            colours.filter("reached_by = reaches").selectExpr(
                "vertex", "reaches AS component"
            )
        )
        unresolved = colours.filter("reached_by <> reaches")
        arcs = write_scratch(
            arcs.frame.join(unresolved.withColumnRenamed("vertex", "source"), "source")
            .join(
                unresolved.withColumnRenamed("vertex", "target"),
                ["target", "reached_by", "reaches"],
            )
            .select("source", "target")
        )


def _colour_vertices(
    graph: CellGraph, vertices: DataFrame, random_seed: int
) -> DataFrame:
    """Rank ``vertices`` randomly and return, for each, the lowest-ranked one it is ``reached_by`` and ``reaches``."""
    ranked = number_rows(
        vertices, [xxhash64("vertex", lit(random_seed)), "vertex"], "priority"
    ).frame
    seeds = ranked.selectExpr(
        "0L AS search", "vertex", "double(priority) AS cost", "vertex AS origin"
    )
    downstream, upstream = run_concurrently(
        vertices.sparkSession,
        [
            partial(least_costs, digraph, seeds, ranked)
            for digraph in (graph, graph.mirrored())
        ],
    )
    reached_by = downstream.selectExpr("vertex", "origin AS reached_by")
    return checkpoint(
        reached_by.join(upstream.selectExpr("vertex", "origin AS reaches"), "vertex")
    ).frame


def _find_local_components(arcs: pa.Table) -> pa.Table:
    """Return the ``component`` of each ``vertex`` in one cell, or null if the component may extend beyond the cell.

    The rest of the graph is modelled as one virtual vertex with arcs to and from every shared vertex. Components
    are then computed with Kosaraju's algorithm (two depth-first passes).
    """
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    rows = sorted(
        zip(
            *(
                arcs[name].to_pylist()
                for name in ("tail", "head", "tail_shared", "shared")
            )
        )
    )
    borders = {
        row[endpoint] for row in rows for endpoint in (0, 1) if row[endpoint + 2]
    }
    edges = [row[:2] for row in rows] + [
        pair for vertex in borders for pair in permutations((vertex, _EXTERNAL_VERTEX))
    ]
    for tail, head in edges:
        successors[tail].append(head)
        predecessors[head].append(tail)

    postorder, visited = [], set()
    stack = [(None, iter(list(successors)))]
    while stack:
        next_vertex = next(
            (vertex for vertex in stack[-1][1] if vertex not in visited), None
        )
        if next_vertex is None:
            postorder.append(stack.pop()[0])
        else:
            visited.add(next_vertex)
            stack.append((next_vertex, iter(successors[next_vertex])))

    root_by_vertex = {}
    for root in reversed(postorder[:-1]):
        pending = [root]
        while pending:
            if (vertex := pending.pop()) not in root_by_vertex:
                root_by_vertex[vertex] = root
                pending += predecessors[vertex]
    external_root = root_by_vertex.pop(_EXTERNAL_VERTEX, None)
    roots = [
        None if root == external_root else root for root in root_by_vertex.values()
    ]
    return pa.table(
        {"vertex": list(root_by_vertex), "component": pa.array(roots, pa.int64())}
    )
