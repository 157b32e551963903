"""Property-based tests for the code that runs in Python workers."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeway.functions import wkb
from lakeway.operators.graph.relaxation import relax_cell
from tests import brute_force as brute
from tests.builders import line_wkb, point_wkb

deterministic_settings = settings(
    derandomize=True, database=None, deadline=None, max_examples=200
)

coordinates = st.floats(-90, 90) | st.floats(-200, 200) | st.floats()
byte_orders = st.sampled_from("<>")
geometries = st.builds(
    line_wkb, st.lists(st.tuples(coordinates, coordinates), max_size=3), byte_orders
) | st.builds(point_wkb, coordinates, coordinates, byte_orders)
# Deliberately corrupt the generated WKB by truncating it and appending random bytes.
corrupted_geometries = st.builds(
    lambda data, length, suffix: data[:length] + suffix,
    geometries,
    st.integers(0, 50),
    st.binary(max_size=20),
)


@deterministic_settings
@given(
    st.lists(st.none() | geometries | corrupted_geometries, max_size=8),
    st.integers(0, 2),
)
def test_vectorized_wkb_decoding_matches_scalar_reference(values, offset):
    batch = pa.array(values, pa.binary())[offset:]
    values = values[offset:]
    for geometry_type, decoder in (
        (wkb.POINT, wkb.point_decoder()),
        (wkb.LINESTRING, wkb.line_decoder()),
    ):
        for decoded, value in zip(decoder.func(batch).to_pylist(), values, strict=True):
            geometry = decoded["geometry"]
            points = geometry and [
                (point["x"], point["y"]) for point in geometry.get("points", [geometry])
            ]
            assert (decoded["status"], points) == brute.decode(value, geometry_type)


vertices = st.integers(-4, 7)
arcs = st.tuples(
    vertices, vertices, st.sampled_from([0.0, 0.0, 1.0, 2.5, 100.0])
).filter(lambda arc: arc[0] != arc[1])


@deterministic_settings
@given(st.lists(arcs, min_size=1, max_size=40), st.data())
def test_relax_cell_matches_dijkstra(edges, data):
    graph_vertices = st.sampled_from(
        sorted({vertex for edge in edges for vertex in edge[:2]})
    )
    pairs = data.draw(
        st.lists(st.tuples(graph_vertices, graph_vertices), min_size=1, max_size=12)
    )
    arc_rows = [
        {
            "edge": edge_id,
            "tail": tail,
            "head": head,
            "cost": cost,
            "shared": False,
            "copied": False,
        }
        for edge_id, (tail, head, cost) in enumerate(edges)
    ]
    search_rows = [
        {
            "cell": 0,
            "search": source,
            "origin": source,
            "vertex": vertex,
            "cost": cost,
            "legs": [],
        }
        for source, target in pairs
        for vertex, cost in ((source, 0.0), (target, None))
    ]

    def compute_labels(search_rows, arc_rows):
        chunks = relax_cell(
            pa.Table.from_pylist(search_rows), pa.Table.from_pylist(arc_rows), slack=0.0
        )
        return [label for chunk in chunks for label in chunk.labels().to_pylist()]

    labels = compute_labels(search_rows, arc_rows)
    expected_costs = brute.trip_costs(
        {pair: pair for pair in pairs}, [(*edge, -1) for edge in edges]
    )
    assert {(label["entry"], label["vertex"]): label["cost"] for label in labels} == {
        pair: cost for pair, cost in expected_costs.items() if cost is not None
    }
    for label in labels:
        path = [edges[step["edge"]] for step in label["steps"]]
        assert [tail for tail, _, _ in path] + [label["vertex"]] == [label["entry"]] + [
            head for _, head, _ in path
        ]
        assert sum(cost for _, _, cost in path) == label["cost"]
    # A retried task can receive its rows in a different order and must still choose the same paths.
    assert compute_labels(search_rows[::-1], arc_rows[::-1]) == labels
