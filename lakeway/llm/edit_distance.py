"""Candidate filters and exact verification for line pairs within a small edit distance, measured in code points."""

from __future__ import annotations

import numpy as np
import xxhash

from lakeway.llm.arrays import sizes_to_offsets, mix64

_BITMAP_BITS = 256
# Odd base for the polynomial rolling hash of substrings, modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def probe_plan(max_edits: int) -> list[tuple[int, int, int]]:
    """List each (length_diff, segment, shift) at which a line may contain a segment of one ``length_diff`` shorter.

    When the shorter line is split into ``max_edits + 1`` segments, at least one is unedited and has no more edits than
    segments on each side of it (Li et al., 2011). Probes for the line's own segments come first.
    """
    plan = [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return sorted(plan, key=lambda probe: (probe[0], abs(probe[2])))


def probe_keys(lines: list[str], max_edits: int) -> np.ndarray:
    """Return one key per line and ``probe_plan`` entry, hashing the substring, segment index and target length."""
    lengths = np.array([len(line) for line in lines], np.int64)
    points = code_points("".join(lines))
    powers, inverse_powers = np.ones((2, len(points) + 1), np.uint64)
    np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), len(points)), out=powers[1:])
    np.cumprod(
        np.broadcast_to(np.uint64(pow(_HASH_BASE, -1, 1 << 64)), len(points)),
        out=inverse_powers[1:],
    )
    prefix_sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(points * powers[:-1], out=prefix_sums[1:])

    length_diff, segment, shift = np.array(probe_plan(max_edits)).T
    target_length = lengths[:, None] - length_diff
    base_offset = sizes_to_offsets(lengths)[:-1, None] + shift
    start, end = (
        base_offset + target_length * boundary // (max_edits + 1)
        for boundary in (segment, segment + 1)
    )
    substring_hash = (prefix_sums[end] - prefix_sums[start]) * inverse_powers[start]
    return mix64(
        substring_hash + mix64(target_length * (max_edits + 1) + segment)
    ).view(np.int64)


def alphabet_keys(line: str, max_edits: int) -> list[int]:
    """Split the alphabet into ``2 * max_edits + 1`` disjoint buckets and hash the line's subsequence for each.

    An edit involves at most two characters, so two lines within ``max_edits`` share at least one bucket hash.
    """
    points = code_points(line)
    n_buckets = 2 * max_edits + 1
    bucket_ids = points % n_buckets
    return [
        xxhash.xxh3_64_intdigest(points[bucket_ids == bucket], bucket) >> 1
        for bucket in range(n_buckets)
    ]


def bigram_bitmap(line: str) -> int:
    """Return a parity bitmap of hashed character bigrams. One edit flips at most four bits."""
    points = code_points(line).astype(np.int64)
    parities = (
        np.bincount(
            (points[:-1] * 37 + points[1:]) % _BITMAP_BITS, minlength=_BITMAP_BITS
        )
        & 1
    )
    return int.from_bytes(np.packbits(parities).tobytes())


def banded_distance(first: str, second: str, max_edits: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``max_edits``.

    Only a band of ``2 * max_edits + 1`` diagonals is computed. Deltas between adjacent cells are stored as
    bit vectors that shift down one row per column (Myers, 1999; Hyyrö, 2003).
    """
    longer, shorter = (first, second) if len(first) >= len(second) else (second, first)
    distance = len(longer) - len(shorter)
    if distance > max_edits:
        return None
    band_mask = (1 << 2 * max_edits + 1) - 1
    bottom_row_bit = 1 << 2 * max_edits
    final_diag_bit = 1 << max_edits + distance
    vert_pos = band_mask >> max_edits << max_edits
    vert_neg = 0
    # Maps each character to the last row it appeared in and its match bitmask within the band at that row.
    char_masks: dict[str, tuple[int, int]] = {}
    for row in range(len(shorter) + max_edits):
        if row < len(longer):
            last_row, mask = char_masks.get(longer[row], (row, 0))
            char_masks[longer[row]] = row, mask >> row - last_row | bottom_row_bit
        if row < max_edits:
            continue
        last_row, mask = char_masks.get(shorter[row - max_edits], (row, 0))
        matches = mask >> row - last_row
        diag_zero = (
            ((matches & vert_pos) + vert_pos ^ vert_pos) | matches | vert_neg
        ) & band_mask
        if not diag_zero & final_diag_bit:
            distance += 1
            if distance > max_edits:
                return None
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & band_mask
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return distance
