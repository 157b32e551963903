"""Hilbert curve index over longitude and latitude, used as a sort key that preserves spatial locality."""

from __future__ import annotations

from lakeway.functions.geometry import bind, is_valid_lon_lat

# The curve covers a 512-degree square, so cells of 1, 1/2, 1/4 ... degree map to contiguous index ranges.
_BITS = 30
_STEPS_PER_DEGREE = 2**_BITS // 512


def _descend(orientation: int, x_bit: int, y_bit: int) -> tuple[int, int]:
    """Return a quadrant's index on the curve and its orientation flags (1 = transposed, 2 = flipped)."""
    if orientation & 2:
        x_bit, y_bit = 1 - x_bit, 1 - y_bit
    if orientation & 1:
        x_bit, y_bit = y_bit, x_bit
    quadrant_index = (3 * x_bit) ^ y_bit
    return quadrant_index, orientation ^ {0: 1, 3: 3}.get(quadrant_index, 0)


def _build_lookup_table() -> list[int]:
    """Map each (orientation, two x bits, two y bits) to four index bits followed by the next orientation."""
    table = []
    for orientation in range(4):
        for x in range(4):
            for y in range(4):
                high_bits, next_orientation = _descend(orientation, x >> 1, y >> 1)
                low_bits, next_orientation = _descend(next_orientation, x & 1, y & 1)
                table.append(high_bits << 4 | low_bits << 2 | next_orientation)
    return table


_LOOKUP_TABLE_SQL = (
    f"array({', '.join(f'{entry}L' for entry in _build_lookup_table())})"
)


def hilbert_index(x: str, y: str) -> str:
    """Return the Hilbert index as a bigint at about 5 cm resolution, or null for invalid coordinates."""
    grid = f"""named_struct(
        'x', floor({x} * {_STEPS_PER_DEGREE}D) + {2 ** (_BITS - 1)}L,
        'y', floor({y} * {_STEPS_PER_DEGREE}D) + {2 ** (_BITS - 1)}L)"""
    lookup_index = "(code & 3L) * 16L + (shiftright(grid.x, bit) & 3L) * 4L + (shiftright(grid.y, bit) & 3L)"
    curve_index = f"""aggregate(
        sequence({_BITS - 2}, 0, -2), 0L,
        (code, bit) -> shiftleft(shiftright(code, 2), 6) | {_LOOKUP_TABLE_SQL}[int({lookup_index})],
        code -> shiftright(code, 2))"""
    return f"if({is_valid_lon_lat(x, y)}, {bind('grid', grid, curve_index)}, NULL)"
