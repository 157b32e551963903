"""Compact GeoJSON serialization. Numbers have at most nine decimals, and no exponent or trailing zeros."""

from __future__ import annotations

from lakeway.functions.geometry import bind


def _format_number(value: str) -> str:
    return bind(
        "digits",
        f"format_number({value}, '0.#########')",
        "if(digits = '-0', '0', digits)",
    )


def _geometry_json(geometry_type: str, coordinates: str) -> str:
    return (
        f"""concat('{{"type":"{geometry_type}","coordinates":', {coordinates}, '}}')"""
    )


def position(point: str) -> str:
    """Format a point as a GeoJSON position, ``[x,y]``."""
    return f"concat('[', {_format_number(f'{point}.x')}, ',', {_format_number(f'{point}.y')}, ']')"


def positions(points: str) -> str:
    """Return an array with the GeoJSON ``position`` of each point."""
    return f"transform({points}, json_point -> {position('json_point')})"


def json_array(json_strings: str) -> str:
    """Join an array of JSON strings into a single JSON array string."""
    return f"concat('[', array_join({json_strings}, ','), ']')"


def line_coordinates(points: str) -> str:
    """Format a line's coordinates as ``[[x,y],[x,y]]``."""
    return json_array(positions(points))


def point_json(point: str) -> str:
    """Serialize a point as a GeoJSON Point."""
    return _geometry_json("Point", position(point))


def line_json(points: str) -> str:
    """Serialize a line as a GeoJSON LineString."""
    return _geometry_json("LineString", line_coordinates(points))


def lines_json(lines: str) -> str:
    """Serialize an array of ``line_coordinates`` as a LineString if it has one element, else a MultiLineString."""
    line_string = _geometry_json("LineString", f"{lines}[0]")
    return f"if(size({lines}) = 1, {line_string}, {_geometry_json('MultiLineString', json_array(lines))})"
