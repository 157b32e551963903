"""Tests for the contraction hierarchy on synthetic graphs, checked against a reference Dijkstra search."""

from itertools import pairwise, product

import pytest

from lakeway.operators.graph import hierarchy, shortcuts
from lakeway.operators.graph.hierarchy import build_hierarchy, compute_cost_matrix
from lakeway.operators.graph.search import SearchNotConvergedError
from lakeway.operators.graph.shortcuts import compute_pair_costs, compute_pair_paths
from tests import brute_force as brute
from tests.builders import create_edge_df
from tests.helpers import assert_rows_equal
from tests.test_graph import (
    generate_edge_case_grid,
    create_pair_df,
    compute_expected_costs,
    get_vertices,
)


@pytest.fixture(scope="module")
def town(spark):
    edges = generate_edge_case_grid(2)
    return edges, build_hierarchy(create_edge_df(spark, edges), cell_edges=64)


def test_paths_are_valid_simple_and_optimal(spark, town, monkeypatch):
    monkeypatch.setattr(hierarchy, "SEARCHES_PER_BATCH", 40)
    monkeypatch.setattr(shortcuts, "PARTS_PER_BATCH", 3000)
    edges, graph = town
    pairs = list(product([*get_vertices(edges), 999, None], repeat=2))
    paths = compute_pair_paths(
        graph, create_pair_df(spark, pairs + pairs[:50])
    ).collect()
    assert_rows_equal(
        [path[:3] for path in paths],
        [(*pair, cost) for pair, cost in compute_expected_costs(edges, pairs).items()],
    )
    for path in paths:
        assert len({step.vertex for step in path.steps}) == len(path.steps)
        assert (path.steps[0].vertex, path.steps[0].agg_cost) == (path.source, 0)
        assert path.steps[-1] == (path.target, None, 0, path.cost)
        for step, next_step in pairwise(path.steps):
            assert (next_step.vertex, step.cost) in brute.build_adjacency_list(
                [edges[step.edge]]
            )[step.vertex]
            assert next_step.agg_cost == step.agg_cost + step.cost


def test_long_path_requires_one_pass_per_level(spark):
    graph = build_hierarchy(
        create_edge_df(spark, [(vertex, vertex + 1, 1, -1) for vertex in range(500)]),
        cell_edges=64,
    )
    pairs_df = create_pair_df(spark, [(0, 500), (500, 0)])
    assert_rows_equal(
        compute_pair_costs(graph, pairs_df, max_passes=3), [(0, 500, 500.0)]
    )
    with pytest.raises(SearchNotConvergedError):
        compute_pair_costs(graph, pairs_df, max_passes=2)


def test_empty_graph(spark):
    assert compute_pair_paths(
        build_hierarchy(create_edge_df(spark, [])), create_pair_df(spark, [(1, 2)])
    ).isEmpty()


def test_cost_matrix_contains_all_reachable_pairs(spark, town, monkeypatch):
    monkeypatch.setattr(hierarchy, "SOURCES_PER_BLOCK", 7)
    edges, graph = town
    adjacency = brute.build_adjacency_list(edges)
    vertices = [*get_vertices(edges), 999]
    vertices_df = spark.createDataFrame(
        [(vertex,) for vertex in [*vertices, 0, None]], "vertex bigint"
    )
    expected = [
        (src, *vertex_cost)
        for src in vertices
        for vertex_cost in brute.dijkstra(adjacency, src).items()
    ]
    assert_rows_equal(compute_cost_matrix(graph, vertices_df, vertices_df), expected)
