"""Slow, pure-Python reference implementations of the map jobs, written independently to verify the Spark results."""

import heapq
import math
import struct
from collections import defaultdict
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq

DRIVABLE_CLASSES = {
    "motorway",
    "primary",
    "residential",
    "secondary",
    "tertiary",
    "trunk",
    "unclassified",
}


def is_valid_coordinate(x, y):
    return x is not None and y is not None and abs(x) <= 180 and abs(y) <= 90


def decode(wkb, geometry_type):
    """Decode WKB of the expected type, Point (1) or LineString (2), and return (status, points)."""
    if wkb is None:
        return "missing", None
    try:
        byte_order = {0: ">", 1: "<"}[wkb[0]]
        point_count = (
            struct.unpack_from(byte_order + "I", wkb, 5)[0] if geometry_type == 2 else 1
        )
        coords = struct.unpack(
            f"{byte_order}{2 * point_count}d", wkb[9 if geometry_type == 2 else 5 :]
        )
    except (KeyError, IndexError, struct.error):
        return "malformed", None
    if (
        struct.unpack_from(byte_order + "I", wkb, 1)[0] != geometry_type
        or point_count < geometry_type
    ):
        return "malformed", None
    points = list(zip(coords[::2], coords[1::2]))
    return (
        ("valid", points)
        if all(is_valid_coordinate(*point) for point in points)
        else ("out_of_range", None)
    )


def planar_length(points):
    return sum((math.dist(a, b) for a, b in pairwise(points)), 0.0)


def _cumulative_distances(points):
    return np.cumsum([0.0, *(math.dist(a, b) for a, b in pairwise(points))])


def interpolate(points, fraction):
    distances = _cumulative_distances(points)
    return tuple(
        float(np.interp(fraction * distances[-1], distances, axis))
        for axis in zip(*points)
    )


def substring(points, start, end):
    distances = _cumulative_distances(points)
    interior_points = [
        point
        for point, distance in zip(points, distances)
        if start * distances[-1] < distance < end * distances[-1]
    ]
    return [interpolate(points, start), *interior_points, interpolate(points, end)]


def vincenty(start, end):
    """Return the geodesic distance in metres by Vincenty's inverse formula. Unreliable for nearly antipodal points."""
    if start == end:
        return 0.0
    a, f = 6378137.0, 1 / 298.257223563
    u1, u2 = (
        math.atan((1 - f) * math.tan(math.radians(point[1]))) for point in (start, end)
    )
    delta_lon = lam = math.radians(end[0] - start[0])
    for _ in range(200):
        north = (
            math.sin(u2 - u1) + 2 * math.sin(u1) * math.cos(u2) * math.sin(lam / 2) ** 2
        )
        sin_s = math.hypot(math.cos(u2) * math.sin(lam), north)
        if sin_s == 0:
            return 0.0
        cos_s = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * math.cos(
            lam
        )
        sigma = math.atan2(sin_s, cos_s)
        sin_a = math.cos(u1) * math.cos(u2) * math.sin(lam) / sin_s
        cos2_a = 1 - sin_a**2
        cos_2sm = cos_s - 2 * math.sin(u1) * math.sin(u2) / cos2_a if cos2_a else 0.0
        c = f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a))
        prev_lam = lam
        lam = delta_lon + (1 - c) * f * sin_a * (
            sigma + c * sin_s * (cos_2sm + c * cos_s * (2 * cos_2sm**2 - 1))
        )
        if abs(lam - prev_lam) <= 1e-15 * abs(lam):
            break
    u_sq = cos2_a * f * (2 - f) / (1 - f) ** 2
    coeff_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    coeff_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    correction = cos_s * (2 * cos_2sm**2 - 1) - coeff_b / 6 * cos_2sm * (
        4 * sin_s**2 - 3
    ) * (4 * cos_2sm**2 - 3)
    return (
        a
        * (1 - f)
        * coeff_a
        * (sigma - coeff_b * sin_s * (cos_2sm + coeff_b / 4 * correction))
    )


def metres(points):
    return sum((vincenty(a, b) for a, b in pairwise(points)), 0.0)


def json_position(point):
    formatted_coords = (f"{value:.9f}".rstrip("0").rstrip(".") for value in point)
    return (
        "["
        + ",".join("0" if coord == "-0" else coord for coord in formatted_coords)
        + "]"
    )


def json_line(points):
    return "[" + ",".join(map(json_position, points)) + "]"


def get_nested_value(value, *path):
    for key in path:
        value = value[key] if value else None
    return value


def posted_speed(segment):
    limit = get_nested_value(segment, "speed_limits", 0, "max_speed")
    if get_nested_value(limit, "value") is None:
        return None
    return limit["value"] * (1.60934 if limit["unit"] == "mph" else 1.0)


def speed(segment):
    speed_limit = posted_speed(segment)
    return (
        {"service": 20.0, "residential": 30.0}.get(segment["class"], 40.0)
        if speed_limit is None
        else speed_limit
    )


def attributes(segment):
    rules = [
        (
            get_nested_value(rule, "access_type"),
            get_nested_value(rule, "when", "heading"),
        )
        for rule in segment["access_restrictions"] or []
    ]
    return {
        "class": segment["class"],
        "subclass": segment["subclass"],
        "surface": get_nested_value(segment, "road_surface", 0, "value"),
        "speed_kmph": float(np.float32(speed(segment))),
        "primary_name": get_nested_value(segment, "names", "primary"),
        "one_way": ("denied", "backward") in rules,
    }


def get_rejection_reason(segment):
    positions = [
        get_nested_value(connector, "at") for connector in segment["connectors"] or []
    ]
    if segment["points"] is None:
        return "bad_geometry"
    if not all(at is not None and 0 <= at <= 1 for at in positions) or positions[
        1:
    ] != sorted(positions[1:]):
        return "bad_connectors"
    return "bad_speed" if speed(segment) <= 0 else None


def pieces(segment):
    connector_by_position = {}
    for index, connector in enumerate(segment["connectors"] or []):
        connector_by_position.setdefault(
            connector["at"] if index else 0.0, connector["connector_id"]
        )
    for piece_no, ((start, source), (end, target)) in enumerate(
        pairwise(connector_by_position.items()), 1
    ):
        endpoints = {"connector_source": source, "connector_target": target}
        points = substring(segment["points"], start, end)
        yield {
            "id": segment["id"],
            "piece_no": piece_no,
            **endpoints,
            "points": points,
            **attributes(segment),
        }


def is_within_bbox(feature, xmin, xmax, ymin, ymax):
    bbox = feature["bbox"]
    if not bbox or None in bbox.values():
        return False
    return (
        bbox["xmin"] >= xmin
        and bbox["xmax"] <= xmax
        and bbox["ymin"] >= ymin
        and bbox["ymax"] <= ymax
    )


def build_adjacency_list(edges):
    """Map each vertex to its (neighbour, cost) pairs, given (source, target, cost, reverse cost) edges."""
    adjacency = defaultdict(list)
    for source, target, cost, reverse_cost in edges:
        for tail, head, weight in (
            (source, target, cost),
            (target, source, reverse_cost),
        ):
            if weight is not None and weight >= 0:
                adjacency[tail].append((head, weight))
    return adjacency


def dijkstra(adjacency, *sources, allowed=lambda vertex: True):
    costs = {}
    queue = [(0.0, source) for source in sorted(sources)]
    while queue:
        cost, vertex = heapq.heappop(queue)
        if vertex not in costs and allowed(vertex):
            costs[vertex] = cost
            for neighbour, weight in adjacency.get(vertex, ()):
                heapq.heappush(queue, (cost + weight, neighbour))
    return costs


def strongly_connected_components(vertices, edges):
    """Map each vertex to the set of vertices in its strongly connected component."""
    forward = build_adjacency_list(edges)
    backward = build_adjacency_list(
        (target, source, cost, reverse_cost)
        for source, target, cost, reverse_cost in edges
    )
    components = {}
    for vertex in vertices:
        if vertex not in components:
            component = frozenset(dijkstra(forward, vertex)) & frozenset(
                dijkstra(backward, vertex)
            )
            components.update(dict.fromkeys(component, component))
    return components


class RoadNetwork:
    """An in-memory road network built from raw segments."""

    def __init__(self, segments):
        self.segments = [
            {**segment, "points": decode(segment["geometry"], 2)[1]}
            for segment in segments
        ]
        self.lines = [segment for segment in self.segments if segment["points"]]
        self.usable = [
            segment for segment in self.segments if not get_rejection_reason(segment)
        ]
        self.roads = [
            segment for segment in self.usable if segment["class"] in DRIVABLE_CLASSES
        ]

    @cached_property
    def pieces(self):
        return [piece for segment in self.usable for piece in pieces(segment)]

    @cached_property
    def vertices(self):
        locations = {}
        for road in sorted(self.roads, key=lambda road: road["id"]):
            for connector in sorted(
                road["connectors"] or [], key=lambda connector: connector["at"]
            ):
                if connector["connector_id"] is not None:
                    locations.setdefault(
                        connector["connector_id"],
                        interpolate(road["points"], connector["at"]),
                    )
        return dict(sorted(locations.items()))

    @cached_property
    def edges(self):
        edges = []
        for piece in self.pieces:
            if piece["class"] in DRIVABLE_CLASSES and None not in (
                piece["connector_source"],
                piece["connector_target"],
            ):
                length = metres(piece["points"])
                cost = length * 3.6 / piece["speed_kmph"]
                reverse_cost = -1.0 if piece["one_way"] else cost
                edges.append(
                    {
                        **piece,
                        "length": length,
                        "cost": cost,
                        "reverse_cost": reverse_cost,
                    }
                )
        return edges

    def links(self, cost_factor=lambda edge: 1.0):
        """Return (source, target, cost, reverse cost) edges with scaled costs, skipping any with a None or 0 factor."""
        return [
            (
                edge["connector_source"],
                edge["connector_target"],
                edge["cost"] * scale,
                edge["reverse_cost"] * scale,
            )
            for edge in self.edges
            if (scale := cost_factor(edge))
        ]

    @cached_property
    def _sites(self):
        return list(self.vertices), np.array(list(self.vertices.values()))

    def snap(self, x, y):
        if not is_valid_coordinate(x, y) or not self.vertices:
            return None
        connector_ids, coords = self._sites
        return connector_ids[
            np.argmin((coords[:, 0] - x) ** 2 + (coords[:, 1] - y) ** 2)
        ]

    def snap_trips(self, trips):
        return {
            trip["trip_id"]: tuple(
                self.snap(trip[f"{endpoint}_lon"], trip[f"{endpoint}_lat"])
                for endpoint in ("origin", "dest")
            )
            for trip in trips
        }

    def boxed_costs(self, endpoints, margin):
        adjacency = build_adjacency_list(self.links())
        costs = dict.fromkeys(endpoints)
        for trip_id, (source, target) in endpoints.items():
            if None not in (source, target) and source != target:
                bounds = [
                    sorted(axis)
                    for axis in zip(self.vertices[source], self.vertices[target])
                ]

                def is_in_bbox(vertex, bounds=bounds):
                    point = self.vertices[vertex]
                    return all(
                        low - margin <= value <= high + margin
                        for value, (low, high) in zip(point, bounds)
                    )

                costs[trip_id] = dijkstra(adjacency, source, allowed=is_in_bbox).get(
                    target
                )
        return costs

    def snap_places(self, places, category):
        return {
            place["id"]: self.snap(*points[0])
            for place in places
            if get_nested_value(place, "categories", "primary") == category
            and (points := decode(place["geometry"], 1)[1])
        }


def trip_costs(endpoints, edges):
    get_costs_from = cache(
        lambda source, adjacency=build_adjacency_list(edges): dijkstra(
            adjacency, source
        )
    )
    return {
        trip_id: (
            get_costs_from(source).get(target)
            if source is not None and source != target
            else None
        )
        for trip_id, (source, target) in endpoints.items()
    }


@cache
def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def whole_map(data_dir):
    return RoadNetwork(table(data_dir, "map_segments"))


@cache
def map_inside(data_dir, extent):
    return RoadNetwork(
        [
            segment
            for segment in table(data_dir, "map_segments")
            if is_within_bbox(segment, *extent)
        ]
    )
