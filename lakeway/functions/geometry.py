"""Point and line geometries stored as plain nested columns, with planar operations on them.

``x`` is longitude and ``y`` latitude. Planar lengths are in degrees; see ``geodesy`` for metres.
"""

from __future__ import annotations

WGS84 = 4326

POINTS_TYPE = "array<struct<x: double, y: double>>"
POINT_TYPE = "struct<srid: int, x: double, y: double>"
LINE_TYPE = f"struct<srid: int, points: {POINTS_TYPE}>"


def bind(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def is_valid_lon_lat(x: str, y: str) -> str:
    """Check that both coordinates are non-null and in range. NaN fails because Spark sorts it above all numbers."""
    return f"coalesce(abs({x}) <= 180D AND abs({y}) <= 90D, false)"


def make_point(x: str, y: str, srid: int = WGS84) -> str:
    """Build a point struct, or null for invalid coordinates. Adding zero normalizes negative zero."""
    return f"if({is_valid_lon_lat(x, y)}, named_struct('srid', {srid}, 'x', {x} + 0D, 'y', {y} + 0D), NULL)"


def make_line(points: str, srid: int = WGS84) -> str:
    """Build a line struct from ``points``."""
    return f"named_struct('srid', {srid}, 'points', {points})"


def envelope(points: str) -> str:
    """Return the bounding box, with no wrapping at the antimeridian."""
    return f"""named_struct(
        'xmin', array_min({points}.x), 'xmax', array_max({points}.x),
        'ymin', array_min({points}.y), 'ymax', array_max({points}.y))"""


def map_legs(points: str, leg_expr: str) -> str:
    """Map ``leg_expr`` over each leg (pair of consecutive points), bound as ``leg_start`` and ``leg_end``."""
    starts = f"slice({points}, 1, size({points}) - 1)"
    ends = f"slice({points}, 2, size({points}) - 1)"
    return f"zip_with({starts}, {ends}, (leg_start, leg_end) -> {leg_expr})"


def total(values: str) -> str:
    """Sum an array of doubles in element order."""
    return f"aggregate({values}, 0D, (subtotal, term) -> subtotal + term)"


def leg_lengths(points: str) -> str:
    """Return the planar length of each leg."""
    return map_legs(points, "hypot(leg_end.x - leg_start.x, leg_end.y - leg_start.y)")


def planar_length(points: str) -> str:
    """Return the planar length of a line in degrees."""
    return total(leg_lengths(points))


def interpolate_points(points: str, fractions: str) -> str:
    """Interpolate points at an array of ``fractions`` of a line's planar length; null for any outside [0, 1].

    Each result has ``x``, ``y``, ``passed`` (the index of the last vertex at or before it) and ``on_point``
    (whether it coincides with that vertex). Fractions 0 and 1 return the line's exact endpoints.
    """

    def make_location(x: str, y: str, vertex_index: str, is_vertex: str) -> str:
        return f"named_struct('x', {x}, 'y', {y}, 'passed', {vertex_index}, 'on_point', {is_vertex})"

    def locate_vertex(index: str) -> str:
        return make_location(
            f"{points}[{index}].x", f"{points}[{index}].y", index, "true"
        )

    def interpolate(axis: str) -> str:
        start = f"{points}[walk.passed].{axis}"
        end = f"{points}[walk.passed + 1].{axis}"
        leg_fraction = f"({distance} - walk.covered) / legs[walk.passed]"
        return f"if(walk.covered = {distance}, {start}, {start} + ({end} - {start}) * ({leg_fraction}))"

    distance = "fraction * whole"
    interior_location = f"""aggregate(
        legs,
        named_struct('covered', 0D, 'passed', 0, 'arrived', false),
        (walk, leg) -> CASE
            WHEN walk.arrived THEN walk
            WHEN walk.covered + leg > {distance}
                THEN named_struct('covered', walk.covered, 'passed', walk.passed, 'arrived', true)
            ELSE named_struct('covered', walk.covered + leg, 'passed', walk.passed + 1, 'arrived', false)
        END,
        walk -> {make_location(interpolate("x"), interpolate("y"), "walk.passed", f"walk.covered = {distance}")})"""
    locations = f"""transform({fractions}, fraction -> CASE
        WHEN fraction = 0D THEN {locate_vertex("0")}
        WHEN fraction = 1D THEN {locate_vertex(f"size({points}) - 1")}
        WHEN fraction > 0D AND fraction < 1D THEN {interior_location}
    END)"""
    # Skip computing leg lengths in the common case where only the endpoints are requested.
    needs_lengths = f"exists({fractions}, fraction -> fraction > 0D AND fraction < 1D)"
    return bind(
        "legs",
        f"if({needs_lengths}, {leg_lengths(points)}, NULL)",
        bind("whole", total("legs"), locations),
    )


def stretch(points: str, start: str, end: str) -> str:
    """Return the points of a line from one ``interpolate_points`` result to a later one."""
    interior_count = f"greatest({end}.passed - {start}.passed - int({end}.on_point), 0)"
    return f"""concat(
        array(named_struct('x', {start}.x, 'y', {start}.y)),
        slice({points}, {start}.passed + 2, {interior_count}),
        array(named_struct('x', {end}.x, 'y', {end}.y)))"""


def line_substring(points: str, start: float, end: float) -> str:
    """Return the points of a line between two fractions of its planar length."""
    if not 0 <= start <= end <= 1:
        raise ValueError(
            f"Fractions must satisfy 0 <= start <= end <= 1, not {start} and {end}."
        )
    endpoints = interpolate_points(points, f"array({float(start)}D, {float(end)}D)")
    return bind("ends", endpoints, stretch(points, "ends[0]", "ends[1]"))
