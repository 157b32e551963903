"""Geodesic lengths in metres on the WGS84 ellipsoid. A spherical model would be off by up to 0.5%."""

from __future__ import annotations

from lakeway.functions.geometry import bind, map_legs, total

# The WGS84 ellipsoid: semi-major axis in metres, and flattening.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257223563

_A = f"{SEMI_MAJOR_AXIS}D"
_B = f"{SEMI_MAJOR_AXIS * (1 - FLATTENING)}D"
_F = f"{FLATTENING}D"
_E2 = f"{FLATTENING * (2 - FLATTENING)}D"
_SECOND_E2 = f"{FLATTENING * (2 - FLATTENING) / (1 - FLATTENING) ** 2}D"

SHORT_LEG_DEGREES = 0.5
_BISECTION_STEPS = 56


def length_metres(points: str) -> str:
    """Sum the geodesic distances between a line's consecutive points."""
    return total(map_legs(points, distance_metres("leg_start", "leg_end")))


def distance_metres(start: str, end: str) -> str:
    """Return the geodesic distance between two points, with a relative error of about 1e-10."""
    dlon = f"abs({end}.x - {start}.x)"
    dlat = f"abs({end}.y - {start}.y)"
    gauss = _mid_latitude_distance(
        f"radians({dlon})", f"radians({dlat})", f"radians({start}.y + {end}.y) / 2D"
    )
    vincenty = _vincenty_distance(
        f"radians(least({dlon}, 360D - {dlon}))", f"{start}.y", f"{end}.y"
    )
    return f"if(greatest({dlon}, {dlat}) <= {SHORT_LEG_DEGREES}D, {gauss}, {vincenty})"


def _mid_latitude_distance(dlon: str, dlat: str, mid_latitude: str) -> str:
    """Compute the distance with Gauss's non-iterative mid-latitude formula. Used for nearly all road legs."""
    terms = f"""named_struct(
        'lon', {dlon}, 'lat', {dlat}, 'cos2', pow(cos({mid_latitude}), 2D))"""
    eta2 = f"({_SECOND_E2} * m.cos2)"
    lat2 = f"pow(m.lat / (1D + {eta2}), 2D)"
    east_component = f"""m.lon * sqrt(m.cos2) * (1D
        + ({lat2} * (1D + 10D * {eta2} - 9D * {_SECOND_E2}) - m.lon * m.lon * (1D - m.cos2)) / 24D)"""
    north_component = f"""m.lat / (1D + {eta2}) * cos(m.lon / 2D) * (1D
        + m.lon * m.lon * m.cos2 * (1D - 2D * {eta2}) / 24D
        + {lat2} * ({eta2} * (2D + 4D * {_SECOND_E2} - 3D * {eta2}) - {_SECOND_E2}) / 8D)"""
    return bind(
        "m",
        terms,
        f"{_A} / sqrt(1D - {_E2} * (1D - m.cos2)) * hypot({east_component}, {north_component})",
    )


def _vincenty_distance(dlon: str, lat1: str, lat2: str) -> str:
    """Compute the distance with Vincenty's series (1975), using bisection on the initial azimuth.

    Vincenty's original iteration fails near antipodal points. After mirroring so that the start point is
    the southern one and further from the equator, longitude increases monotonically with azimuth (Karney,
    2013), so bisection always converges. The residual longitude is added as distance along the parallel.
    """

    def to_reduced_latitude(degrees: str) -> str:
        return f"atan((1D - {_F}) * tan(radians({degrees})))"

    endpoints = f"""named_struct(
        'lon', {dlon},
        'south', {to_reduced_latitude(f"greatest(abs({lat1}), abs({lat2}))")},
        'other', {to_reduced_latitude(f"least(abs({lat1}), abs({lat2})) * -signum({lat1}) * signum({lat2})")})"""
    arc = """named_struct(
        'sin0', sin(aim.azimuth) * cos(e.south),
        'from', -atan2(sin(e.south), cos(aim.azimuth) * cos(e.south)),
        'to', atan2(sin(e.other), sqrt(
            pow(cos(aim.azimuth) * cos(e.south), 2D) + sin(e.south + e.other) * sin(e.south - e.other))))"""
    terms = """named_struct(
        'span', arc.to - arc.from, 'mid', cos(arc.to + arc.from), 'cos2', 1D - arc.sin0 * arc.sin0)"""
    u2 = f"({_SECOND_E2} * t.cos2)"
    coef_a = (
        f"(1D + {u2} / 16384D * (4096D + {u2} * (-768D + {u2} * (320D - 175D * {u2}))))"
    )
    coef_b = f"({u2} / 1024D * (256D + {u2} * (-128D + {u2} * (74D - 47D * {u2}))))"
    coef_c = f"({_F} / 16D * t.cos2 * (4D + {_F} * (4D - 3D * t.cos2)))"
    cosine_term = "cos(t.span) * (2D * t.mid * t.mid - 1D)"
    lon_residual = f"""e.lon
        - atan2(arc.sin0 * sin(arc.to), cos(arc.to)) - atan2(arc.sin0 * sin(-arc.from), cos(arc.from))
        + (1D - {coef_c}) * {_F} * arc.sin0 * (t.span + {coef_c} * sin(t.span) * (t.mid + {coef_c} * {cosine_term}))"""
    metres = f"""{_A} * arc.sin0 * r.missing + {_B} * {coef_a} * (t.span - r.b * sin(t.span) * (
        t.mid + r.b / 4D * ({cosine_term}
            - r.b / 6D * t.mid * (4D * pow(sin(t.span), 2D) - 3D) * (4D * t.mid * t.mid - 3D))))"""
    step = f"""named_struct(
        'azimuth', aim.azimuth + signum(r.missing) * pi() / pow(2D, halving), 'metres', {metres})"""
    step = bind("r", f"named_struct('missing', {lon_residual}, 'b', {coef_b})", step)
    bisection = f"""aggregate(
        sequence(2, {_BISECTION_STEPS}), named_struct('azimuth', pi() / 2D, 'metres', 0D),
        (aim, halving) -> {bind("arc", arc, bind("t", terms, step))}, aim -> aim.metres)"""
    return bind("e", endpoints, bisection)
