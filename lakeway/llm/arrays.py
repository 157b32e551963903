"""NumPy and Arrow helpers for processing a batch of texts as one flat array.

Row boundaries in a flat array are given by *offsets*: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive rows to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. Empty rows sum to zero."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    starts = run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def flatten(
    column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (as a zero-copy view) and offsets of a string or binary array without nulls."""
    _, offsets_buf, data_buf = column.buffers()
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(
        column.type
    )
    offsets = np.frombuffer(
        offsets_buf, np.int64 if large else np.int32, column.offset + len(column) + 1
    )[column.offset :]
    values = np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]).astype(np.int64) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per row. The inverse of ``flatten``."""
    offsets_buf = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buf, pa.py_buffer(values)]
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``limit`` bytes of ``column``. An oversized row gets its own chunk."""
    for batch in batches:
        offsets = flatten(batch[column])[1] if batch.num_rows else None
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            )
            yield batch.slice(start, end - start)
            start = end
        # Workers are reused across tasks and would otherwise each retain their peak memory allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
