"""Well-known binary (WKB) encoding and decoding for 2D points and lines.

Spark has no built-in function that reads bytes as doubles, so these are vectorized Arrow UDFs.
The decoders are marked non-deterministic only to stop Catalyst from re-evaluating them for a filter on
their result. This also blocks predicate pushdown, so apply filters on other columns before decoding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    StringType,
    StructType,
)

from lakeway.functions.geometry import WGS84

# WKB type codes.
POINT, LINESTRING = 1, 2
STATUSES = ("missing", "malformed", "out_of_range", "valid")

_HEADER_BYTES = {POINT: 5, LINESTRING: 9}
_POINT_BYTES = 16
_XY = StructType().add("x", DoubleType()).add("y", DoubleType())
_POINT = (
    StructType()
    .add("srid", IntegerType())
    .add("x", DoubleType())
    .add("y", DoubleType())
)
_LINE = StructType().add("srid", IntegerType()).add("points", ArrayType(_XY))


def _read_numbers(
    data: np.ndarray, offsets: np.ndarray, little_endian: np.ndarray, dtype_code: str
) -> np.ndarray:
    raw = sliding_window_view(data, np.dtype(dtype_code).itemsize)[offsets]
    return np.where(
        little_endian,
        raw.view("<" + dtype_code).ravel(),
        raw.view(">" + dtype_code).ravel(),
    )


def _decode(values: pa.Array, wkb_type: int) -> pa.StructArray:
    missing = values.is_null().to_numpy(zero_copy_only=False)
    values = values.fill_null(b"").cast(pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    starts, sizes = offsets[:-1], np.diff(offsets)
    # Pad the buffer so the header of a truncated last value can be read; the size check then rejects it.
    data = np.pad(
        np.frombuffer(values.buffers()[2] or b"", np.uint8), (0, _POINT_BYTES)
    )

    little_endian = data[starts] == 1
    well_formed = (data[starts] <= 1) & (
        _read_numbers(data, starts + 1, little_endian, "u4") == wkb_type
    )
    point_counts = np.ones(len(values), np.int64)
    if wkb_type == LINESTRING:
        point_counts = _read_numbers(data, starts + 5, little_endian, "u4").astype(
            np.int64
        )
        well_formed &= point_counts >= 2
    well_formed &= sizes == _HEADER_BYTES[wkb_type] + _POINT_BYTES * point_counts
    point_counts[~well_formed] = 0

    point_offsets = np.concatenate([[0], np.cumsum(point_counts)])
    rows = np.repeat(np.arange(len(values)), point_counts)
    pos = (
        starts[rows]
        + _HEADER_BYTES[wkb_type]
        + _POINT_BYTES * (np.arange(len(rows)) - point_offsets[rows])
    )
    x = _read_numbers(data, pos, little_endian[rows], "f8")
    y = _read_numbers(data, pos + 8, little_endian[rows], "f8")
    valid = well_formed.copy()
    valid[rows[~((np.abs(x) <= 180) & (np.abs(y) <= 90))]] = False

    if wkb_type == LINESTRING:
        points = pa.StructArray.from_arrays([x, y], ["x", "y"])
        fields = {
            "points": pa.ListArray.from_arrays(
                pa.array(point_offsets, pa.int32()), points
            )
        }
    else:
        point_indices = pa.array(point_offsets[:-1], mask=~well_formed)
        fields = {"x": pc.take(x, point_indices), "y": pc.take(y, point_indices)}
    srid = np.full(len(values), WGS84, np.int32)
    geometry = pa.StructArray.from_arrays(
        [srid, *fields.values()], ["srid", *fields], mask=pa.array(~valid)
    )
    status = pa.array(STATUSES).take(
        np.select([missing, ~well_formed, ~valid], [0, 1, 2], 3)
    )
    return pa.StructArray.from_arrays([status, geometry], ["status", "geometry"])


def _make_decoder_udf(decode_fn, geometry_schema: StructType):
    result_schema = (
        StructType().add("status", StringType()).add("geometry", geometry_schema)
    )
    return arrow_udf(decode_fn, result_schema).asNondeterministic()


def line_decoder():
    """Return a UDF that decodes a WKB line to ``status`` (one of ``STATUSES``) and ``geometry`` (null if invalid)."""

    def decode_line(values: pa.Array) -> pa.Array:
        return _decode(values, LINESTRING)

    return _make_decoder_udf(decode_line, _LINE)


def point_decoder():
    """Return a UDF that decodes a WKB point to ``status`` (one of ``STATUSES``) and ``geometry`` (null if invalid)."""

    def decode_point(values: pa.Array) -> pa.Array:
        return _decode(values, POINT)

    return _make_decoder_udf(decode_point, _POINT)


def point_encoder():
    """Return a UDF that encodes a point as little-endian WKB without an embedded SRID."""

    def encode_point(points: pa.Array) -> pa.Array:
        records = np.empty(
            len(points), [("order", "u1"), ("kind", "<u4"), ("x", "<f8"), ("y", "<f8")]
        )
        records["order"], records["kind"] = 1, POINT
        for axis in "xy":
            records[axis] = points.field(axis).to_numpy(zero_copy_only=False)
        buffers = [None, pa.py_buffer(records.tobytes())]
        encoded = pa.Array.from_buffers(
            pa.binary(records.itemsize), len(points), buffers
        )
        return pc.if_else(points.is_valid(), encoded.cast(pa.binary()), None)

    return arrow_udf(encode_point, BinaryType())
