"""Tests for the graph operators on synthetic graphs, using small cells to force partitioning."""

import random
from itertools import pairwise, product
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import expr

from lakeway.operators.graph import cells, relaxation, search, sweeps
from lakeway.operators.graph.cells import partition_graph
from lakeway.operators.graph.components import connected_components
from lakeway.operators.graph.guidance import add_landmarks_and_overlay
from lakeway.operators.graph.paths import path_costs, shortest_paths
from lakeway.operators.graph.search import (
    SearchOptions,
    SearchNotConvergedError,
    least_costs,
)
from lakeway.operators.graph.strong import strong_components
from lakeway.workspace import checkpoint, write_scratch
from tests import brute_force as brute
from tests.builders import create_edge_df
from tests.helpers import assert_rows_equal


def generate_edge_case_grid(seed, side=9):
    """Generate the edges of a grid graph that covers common edge cases.

    Includes tied and zero costs, one-way and closed edges, self-loops, parallel edges,
    a high-degree vertex and a disconnected component.
    """
    rng = random.Random(seed)

    def random_edge(source, target):
        cost = rng.choice([0, 0, 1, 1, 2, 3, 5])
        return (
            source,
            target,
            *rng.choice(
                [(cost, cost)] * 5
                + [(cost, -1), (-1, cost), (cost, cost + 2), (-1, None)]
            ),
        )

    coords = list(product(range(side), repeat=2))
    edges = [
        random_edge(x * side + y, x * side + y + 1) for x, y in coords if y + 1 < side
    ]
    edges += [
        random_edge(x * side + y, (x + 1) * side + y) for x, y in coords if x + 1 < side
    ]
    edges += [(-7, vertex, 6, 6) for vertex in range(0, side * side, 2)]
    edges += [random_edge(3, 3), random_edge(0, 1), random_edge(0, 1)]
    return edges + [(2**62, 2**62 + 1, 4, -1), (500, 40, 1, -1), (41, 501, 1, -1)]


def create_pair_df(spark, pairs):
    return spark.createDataFrame(pairs, "source bigint, target bigint")


def create_seed_df(spark, seeds):
    seeds_df = spark.createDataFrame(seeds, "search bigint, vertex bigint")
    return seeds_df.selectExpr("*", "0D AS cost", "vertex AS origin")


def get_vertices(edges):
    return sorted({vertex for edge in edges for vertex in edge[:2]})


def compute_expected_costs(edges, pairs):
    costs = brute.trip_costs({pair: pair for pair in pairs}, edges)
    return {pair: float(cost) for pair, cost in costs.items() if cost is not None}


def build_guided_graph(graph, side):
    positions_df = graph.members.selectExpr(
        "vertex", f"vertex DIV {side} AS x", f"vertex % {side} AS y"
    )
    return add_landmarks_and_overlay(graph, positions_df.distinct())


GRID_CASES = {
    "whole": (1, 10_000, False),
    "five cells": (2, 40, False),
    "three cells, guided": (3, 70, True),
}


@pytest.fixture(scope="module", params=GRID_CASES)
def town(request, spark):
    seed, cell_edges, is_guided = GRID_CASES[request.param]
    edges = generate_edge_case_grid(seed)
    vertices = [*get_vertices(edges), 999, None]
    pairs = list(product([*vertices[::4], 500, 2**62], vertices))
    graph = partition_graph(create_edge_df(spark, edges), cell_edges)
    return (
        edges,
        build_guided_graph(graph, 9) if is_guided else graph,
        pairs,
        cell_edges,
    )


def test_cell_sizes_stay_within_limit(town):
    _, graph, _, cell_edges = town
    cell_sizes = (
        graph.arcs.select("cell", "edge").distinct().groupBy("cell").count().collect()
    )
    assert max(row["count"] for row in cell_sizes) <= cell_edges * (
        1 + cells.HALO_FRACTION
    )
    assert graph.members.filter("shared").isEmpty() == (cell_edges > 100)


def test_path_costs_match_dijkstra(spark, town):
    edges, graph, pairs, _ = town
    expected = [
        (*pair, cost) for pair, cost in compute_expected_costs(edges, pairs).items()
    ]
    assert_rows_equal(
        path_costs(graph, create_pair_df(spark, pairs + pairs[:50])), expected
    )


def test_paths_are_valid_simple_and_optimal(spark, town):
    edges, graph, pairs, _ = town
    # Most of these cost estimates are too low; they must not affect the results.
    pairs_df = create_pair_df(spark, pairs).selectExpr(
        "*", "nullif(pmod(hash(source, target), 7), 6) AS guess"
    )
    paths = shortest_paths(
        graph, pairs_df.withColumn("guess", expr("if(source % 8 = 3, 2, guess)"))
    ).collect()
    assert {path[:2]: path.cost for path in paths} == compute_expected_costs(
        edges, pairs
    )
    assert len(paths) == len(compute_expected_costs(edges, pairs))
    for path in paths:
        assert len({step.vertex for step in path.steps}) == len(path.steps)
        assert (path.steps[0].vertex, path.steps[0].agg_cost) == (path.source, 0)
        assert path.steps[-1] == (path.target, None, 0, path.cost)
        for step, next_step in pairwise(path.steps):
            assert (next_step.vertex, step.cost) in brute.build_adjacency_list(
                [edges[step.edge]]
            )[step.vertex]
            assert next_step.agg_cost == step.agg_cost + step.cost


def test_slack_bounds_approximation_error(spark, town):
    edges, graph, pairs, _ = town
    pairs = random.Random(0).sample(pairs, 60)
    optimal = compute_expected_costs(edges, pairs)
    costs_df = path_costs(graph, create_pair_df(spark, pairs), SearchOptions(slack=0.5))
    actual = {row[:2]: row.cost for row in costs_df.collect()}
    assert actual.keys() == optimal.keys()
    assert all(
        optimal[pair] <= cost <= 1.5 * optimal[pair] for pair, cost in actual.items()
    )


def test_multi_source_search_respects_max_cost(spark, town):
    edges, graph, _, _ = town
    adjacency = brute.build_adjacency_list(edges)
    sources = [0, 80, 2**62, 999]
    seeds_df = create_seed_df(spark, [(0, src) for src in sources])
    rows = least_costs(graph, seeds_df, max_cost=4).collect()
    expected = [
        (vertex, cost)
        for vertex, cost in brute.dijkstra(adjacency, *sources).items()
        if cost <= 4
    ]
    assert_rows_equal([(row.vertex, row.cost) for row in rows], expected)
    assert all(
        brute.dijkstra(adjacency, row.origin)[row.vertex] == row.cost for row in rows
    )


def test_least_costs_to_target_vertices(spark, town):
    edges, graph, _, _ = town
    adjacency = brute.build_adjacency_list(edges)
    sources = [0, 44, 500, 999]
    targets = [0, 17, 80, 501, 999]
    seeds_df = create_seed_df(spark, [(src, src) for src in sources])
    costs_df = least_costs(
        graph,
        seeds_df,
        spark.createDataFrame([(vertex,) for vertex in targets], "vertex bigint"),
    )
    distances = {src: brute.dijkstra(adjacency, src) for src in sources}
    expected = [
        (src, dst, distances[src][dst], src)
        for src in sources
        for dst in targets
        if dst in distances[src]
    ]
    assert_rows_equal(costs_df, expected)


def test_halos_do_not_block_label_propagation_between_cells(spark):
    edges = [
        (src + 1000 * seed, dst + 1000 * seed, *costs)
        for seed in range(30)
        for src, dst, *costs in generate_edge_case_grid(seed, side=6)
    ]
    adjacency = brute.build_adjacency_list(edges)
    sources = get_vertices(edges)[::5]
    seeds_df = create_seed_df(spark, [(src, src) for src in sources])
    expected = [
        (src, *vertex_cost, src)
        for src in sources
        for vertex_cost in brute.dijkstra(adjacency, src).items()
    ]
    assert_rows_equal(
        least_costs(
            partition_graph(create_edge_df(spark, edges), cell_edges=17), seeds_df
        ),
        expected,
    )


def test_batched_and_chunked_search_matches_dijkstra(spark, monkeypatch):
    monkeypatch.setattr(sweeps, "SEARCHES_PER_BATCH", 7)
    monkeypatch.setattr(relaxation, "CHUNK_ARCS", 1000)
    edges = generate_edge_case_grid(4)
    pairs = list(product(get_vertices(edges), [0, 40, 77]))
    costs_df = path_costs(
        partition_graph(create_edge_df(spark, edges)), create_pair_df(spark, pairs)
    )
    assert_rows_equal(
        costs_df,
        [(*pair, cost) for pair, cost in compute_expected_costs(edges, pairs).items()],
    )


def test_hand_computed_paths(spark):
    graph = partition_graph(
        create_edge_df(
            spark, [(1, 2, 10, 10), (2, 3, 10, -1), (1, 3, 30, 30), (4, 5, 5, 5)]
        )
    )
    paths_df = shortest_paths(
        graph, create_pair_df(spark, [(1, 3), (3, 1), (3, 2), (1, 4), (1, 1)])
    )
    assert_rows_equal(
        paths_df.select("source", "target", "cost", "steps.edge"),
        [
            (1, 3, 20.0, [0, 1, None]),
            (3, 1, 30.0, [2, None]),
            (3, 2, 40.0, [2, 0, None]),
        ],
    )


@pytest.fixture(scope="module")
def long_road(spark):
    edges = [(vertex, vertex + 1, 1, 1) for vertex in range(2, 80)] + [(1, 3, 1, -1)]
    return partition_graph(create_edge_df(spark, edges), cell_edges=5)


def test_search_raises_when_not_converged(spark, long_road):
    with pytest.raises(SearchNotConvergedError):
        path_costs(
            long_road, create_pair_df(spark, [(2, 80)]), SearchOptions(max_passes=2)
        )


def test_search_terminates_early_for_nearby_and_unreachable_targets(spark, long_road):
    costs_df = path_costs(
        long_road,
        create_pair_df(spark, [(40, 46), (40, 1), (1, 4)]),
        SearchOptions(max_passes=3),
    )
    assert_rows_equal(costs_df, [(40, 46, 6.0), (1, 4, 2.0)])


def test_search_logs_only_changed_labels_and_cleans_up_log_files(
    spark, long_road, monkeypatch
):
    written = []
    monkeypatch.setattr(search, "LOG_PARTS", 4)
    monkeypatch.setattr(
        search,
        "write_scratch",
        lambda *a, **k: written.append(write_scratch(*a, **k)) or written[-1],
    )
    assert_rows_equal(
        path_costs(long_road, create_pair_df(spark, [(2, 28)])), [(2, 28, 26.0)]
    )
    # Six passes write one new label each, with a compaction after the fourth.
    assert [part.rows for part in written if "pass_no" in part.frame.columns] == [
        1,
        1,
        1,
        1,
        4,
        1,
        1,
    ]
    assert not any(
        Path(urlsplit(path).path).exists()
        for part in written
        for path in part.frame.inputFiles()
    )


def test_landmarks_overlay_and_slack_reduce_search_space(spark):
    rng, side = random.Random(7), 60
    coords = list(product(range(side), repeat=2))
    streets = [
        (x * side + y, x * side + y + 1, x % 10) for x, y in coords if y + 1 < side
    ]
    streets += [
        (x * side + y, (x + 1) * side + y, y % 10) for x, y in coords if x + 1 < side
    ]
    edges = [
        (*ends, cost, cost)
        for *ends, minor in streets
        for cost in [rng.uniform(8, 12) * (1 if minor else 0.5)]
    ]
    pairs = [
        (source, rng.randrange(side * side))
        for source in rng.sample(range(side * side), 100)
    ]
    base_graph = partition_graph(create_edge_df(spark, edges), cell_edges=2400)
    optimal = compute_expected_costs(edges, pairs)
    guided_graph = build_guided_graph(base_graph, side)
    efforts = []
    for graph, slack in ((base_graph, 0.0), (guided_graph, 0.0), (guided_graph, 0.1)):
        options = SearchOptions(slack, effort=spark.sparkContext.accumulator(0))
        actual = {
            row[:2]: row.cost
            for row in path_costs(
                graph, create_pair_df(spark, pairs), options
            ).collect()
        }
        assert all(
            cost - 1e-9 <= actual[pair] <= cost * (1 + slack) + 1e-9
            for pair, cost in optimal.items()
        )
        efforts.append(options.effort.value)
    assert efforts[1] < 0.7 * efforts[0] and efforts[2] < 0.8 * efforts[1], efforts
    assert guided_graph.overlay.count() < 0.5 * guided_graph.arcs.count()


def test_empty_graph(spark):
    graph = partition_graph(create_edge_df(spark, []))
    assert shortest_paths(graph, create_pair_df(spark, [(1, 2)])).isEmpty()
    assert strong_components(create_edge_df(spark, [])).isEmpty()


def get_component_members(labels_df, vertices):
    rows = labels_df.collect()
    component_ids = {vertex: vertex for vertex in vertices} | dict(rows)
    assert len(rows) == len(dict(rows))
    assert all(component_ids[root] == root for root in component_ids.values())
    return {
        vertex: frozenset(
            v for v in vertices if component_ids[v] == component_ids[vertex]
        )
        for vertex in vertices
    }


@pytest.mark.parametrize("links_per_task", [10_000, 60])
def test_connected_components_of_chains_and_star_with_random_ids(spark, links_per_task):
    ids = random.Random(5).sample(range(-1000, 1000), 400)
    edges = [
        (*pair, 1, 1)
        for chain in (ids[:150], ids[150:160], ids[160:162])
        for pair in pairwise(chain)
    ]
    edges += [(ids[200], leaf, 1, 1) for leaf in ids[201:300]] + [
        (ids[399], ids[399], 1, 1)
    ] * 100
    labels = connected_components(
        checkpoint(create_edge_df(spark, edges)), links_per_task
    )
    assert get_component_members(
        labels.frame, get_vertices(edges)
    ) == brute.strongly_connected_components(get_vertices(edges), edges)


@pytest.mark.parametrize("cell_edges", [10_000, 60])
def test_strong_components(spark, cell_edges):
    rng = random.Random(6)
    edges = [
        (vertex, vertex + rng.choice([-3, -2, -1, 1, 2, 3]), 1, -1)
        for vertex in list(range(70)) * 2
    ]
    edges += [
        (100, 101, 1, 1),
        (101, 5, -1, 1),
        (102, 103, None, -1),
        (104, 104, 1, 1),
        (7, 8, 0, 0),
    ]
    labels_df = strong_components(create_edge_df(spark, edges), cell_edges)
    assert get_component_members(
        labels_df, get_vertices(edges)
    ) == brute.strongly_connected_components(get_vertices(edges), edges)
