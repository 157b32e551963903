"""Pack documents into training sequences by concatenating their tokens and splitting into fixed-length windows.

The first pass tokenizes each partition and tracks a running token count within it. Prefix sums over the partition
totals then give each document its global stream offset, and the second pass splits the stream without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    substring,
    transform,
)

from lakeway.llm.arrays import to_binary_array, flatten
from lakeway.llm.tokenizing import (
    ID_TYPE,
    DocumentTokenizer,
    in_stream_order,
    partition_offset,
)
from lakeway.workspace import write_scratch

SEQUENCE_LENGTH = 1024


def build_token_stream(docs: DataFrame, tokenizer: DocumentTokenizer) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, token count (``doc_tokens``) and start ``position`` in the stream."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for chunk, token_ids, offsets in tokenizer.encode(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": to_binary_array(token_ids, offsets),
                    "doc_tokens": np.diff(offsets),
                    "position": running_total + offsets[:-1],
                    "partition": chunk["partition"],
                }
            )
            running_total += len(token_ids)

    schema = (
        "doc_id bigint, ids binary, doc_tokens bigint, position bigint, partition int"
    )
    # Range partition bounds are sampled, so materialise the partitions before computing their totals.
    tokenized_docs = write_scratch(
        in_stream_order(docs).mapInArrow(tokenize, schema)
    ).frame
    global_position = partition_offset(tokenized_docs, "doc_tokens") + col("position")
    return tokenized_docs.withColumn("position", global_position).drop("partition")


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Split documents at sequence boundaries, returning one row per segment. Only the last sequence may be partial.

    Each segment has ``doc_id``; ``start``, its token offset in the document; ``length``; ``ids``; ``doc_tokens``;
    ``sequence_id``; and ``offset``, its token offset in that sequence.

    Null or empty text produces only the end-of-document token, and long text spans multiple sequences. All rows
    are packed in the order defined by ``in_stream_order``, including duplicates and rows with a null ID. Other
    columns are ignored. Empty input gives empty output.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    sequence_ids_expr = f"sequence(position div {sequence_length}, (position + doc_tokens - 1) div {sequence_length})"
    window_start = col("sequence_id") * sequence_length - col("position")
    start = greatest(window_start, lit(0))
    length = least(window_start + sequence_length, col("doc_tokens")) - start
    token_ids = substring(
        "ids",
        (start * ID_TYPE.itemsize + 1).cast("int"),
        (length * ID_TYPE.itemsize).cast("int"),
    )
    return (
        build_token_stream(docs, tokenizer)
        .withColumn("sequence_id", explode(expr(sequence_ids_expr)))
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            token_ids.alias("ids"),
            "doc_tokens",
            "sequence_id",
            (start - window_start).alias("offset"),
        )
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate segments into rows of ``sequence_id``, padded ``input_ids``, ``n_tokens`` and ``boundaries``."""

    def concat_and_pad(segment_tokens: pa.Array) -> pa.Array:
        token_ids, offsets = flatten(
            pc.binary_join(
                segment_tokens, pa.scalar(b"", segment_tokens.type.value_type)
            ),
            ID_TYPE,
        )
        input_ids = np.full((len(segment_tokens), sequence_length), pad_id, np.int32)
        input_ids[np.arange(sequence_length) < np.diff(offsets)[:, None]] = token_ids
        return pa.FixedSizeListArray.from_arrays(
            input_ids.ravel(), sequence_length
        ).cast(pa.list_(pa.int32()))

    sorted_segments = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        arrow_udf(concat_and_pad, "array<int>")("pieces.ids").alias("input_ids"),
        "n_tokens",
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )
