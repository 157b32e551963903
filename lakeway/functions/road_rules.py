"""Routing rules for nested road segments: speed, direction, validation and splitting at connectors.

Functions with a ``prefix`` argument read a segment's columns, with the geometry already decoded. ``prefix``
is empty for top-level columns, or a qualifier such as ``"segment."`` for the fields of a struct.
"""

from __future__ import annotations

from lakeway.functions.geometry import bind, interpolate_points, make_line, stretch

# Segment columns read by these rules.
SEGMENT_COLUMNS = (
    "id",
    "geometry",
    "class",
    "subclass",
    "names",
    "connectors",
    "road_surface",
    "speed_limits",
    "access_restrictions",
)

# Road classes used for car routing.
DRIVABLE_CLASSES = (
    "motorway",
    "primary",
    "residential",
    "secondary",
    "tertiary",
    "trunk",
    "unclassified",
)

# Kilometres per mile, and default speeds in km/h for roads with no posted limit.
KM_PER_MILE = 1.60934
CLASS_DEFAULT_KMPH = {"service": 20, "residential": 30}
DEFAULT_KMPH = 40

# Sentinel reverse cost for one-way edges. It marks the reverse direction as impassable and is never a weight.
ONE_WAY_REVERSE_COST = -1


def first_speed_limit(prefix: str = "") -> tuple[str, str]:
    """Return the value and unit of the first speed limit, which is applied to the whole segment."""
    limit = f"get({prefix}speed_limits, 0).max_speed"
    return f"{limit}.value", f"{limit}.unit"


def posted_kmph(value: str, unit: str) -> str:
    """Convert a speed limit to km/h. Only the exact unit ``mph`` is converted."""
    return f"({value} * if({unit} = 'mph', {KM_PER_MILE}D, 1D))"


def default_kmph(road_class: str) -> str:
    """Return the default speed for a road class."""
    cases = " ".join(
        f"WHEN '{name}' THEN {kmph}D" for name, kmph in CLASS_DEFAULT_KMPH.items()
    )
    return f"CASE {road_class} {cases} ELSE {DEFAULT_KMPH}D END"


def speed_kmph(value: str, unit: str, road_class: str) -> str:
    """Return the posted limit in km/h, falling back to the road class default."""
    return f"coalesce({posted_kmph(value, unit)}, {default_kmph(road_class)})"


def travel_seconds(metres: str, kmph: str) -> str:
    """Return the travel time in seconds for a distance at the given speed."""
    return f"({metres}) / (double({kmph}) * 1000D / 3600D)"


def one_way(prefix: str = "") -> str:
    """Check whether any restriction denies backward travel, ignoring its other conditions. Never null."""
    denies_backward = "rule.access_type = 'denied' AND rule.`when`.heading = 'backward'"
    return f"coalesce(exists({prefix}access_restrictions, rule -> {denies_backward}), false)"


def attributes(prefix: str = "") -> dict[str, str]:
    """Return the flattened attributes that pieces inherit from their segment, keyed by column name."""
    return {
        "class": f"{prefix}class",
        "subclass": f"{prefix}subclass",
        "surface": f"get({prefix}road_surface, 0).value",
        "speed_kmph": f"float({speed_kmph(*first_speed_limit(prefix), f'{prefix}class')})",
        "primary_name": f"{prefix}names.`primary`",
        "one_way": one_way(prefix),
    }


def rejection_reason(prefix: str = "") -> str:
    """Return the first reason a segment cannot be split or assigned a cost, or null if it is valid."""
    # The first connector is always treated as position 0, so only later ones can be out of order.
    invalid_connectors = f"""filter({prefix}connectors, (entry, entry_no) ->
        NOT coalesce(entry.`at` >= 0D AND entry.`at` <= 1D, false)
        OR (entry_no >= 2 AND entry.`at` < get({prefix}connectors, entry_no - 1).`at`))"""
    return f"""CASE
        WHEN {prefix}geometry IS NULL THEN 'bad_geometry'
        WHEN array_size({invalid_connectors}) > 0 THEN 'bad_connectors'
        WHEN {first_speed_limit(prefix)[0]} <= 0 THEN 'bad_speed'
    END"""


def _cuts(prefix: str) -> str:
    """Return the ``connector`` and ``fraction`` of each split point of a valid segment.

    The first connector is treated as position 0. A connector at the same position as the previous one is skipped.
    """
    split_points = f"""transform({prefix}connectors, (entry, entry_no) ->
        named_struct('connector', entry.connector_id, 'fraction', if(entry_no = 0, 0D, entry.`at`)))"""
    is_new_position = "cut_no = 0 OR cut.fraction <> get(placed, cut_no - 1).fraction"
    return bind(
        "placed", split_points, f"filter(placed, (cut, cut_no) -> {is_new_position})"
    )


def links(prefix: str = "") -> str:
    """Return an array with the ``source`` and ``target`` connector of each piece of a valid segment."""
    pairs = """transform(slice(cuts, 2, array_size(cuts)), (cut, before) ->
        named_struct('source', cuts[before].connector, 'target', cut.connector))"""
    return bind("cuts", _cuts(prefix), pairs)


def pieces(prefix: str = "") -> str:
    """Split a valid segment into an array of (``piece_no``, ``connector_source``, ``connector_target``, ``geometry``).

    Any geometry beyond the last connector is dropped.
    """
    line = f"{prefix}geometry.points"
    pieces_expr = f"""transform(slice(cuts, 2, array_size(cuts)), (cut, before) -> named_struct(
        'piece_no', before + 1,
        'connector_source', cuts[before].connector,
        'connector_target', cut.connector,
        'geometry', {make_line(stretch(line, "spots[before]", "spots[before + 1]"))}))"""
    return bind(
        "cuts",
        _cuts(prefix),
        bind("spots", interpolate_points(line, "cuts.fraction"), pieces_expr),
    )
