"""Helpers for reading a corpus and joining operator results back to it.

Operators work on a narrow projection, so their columns never collide with other corpus columns. Rows are
keyed by ``doc_id`` and a hash of the text. Rows with a null or duplicate ID therefore get their own
annotations, while rows with the same ID and text get identical ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeway.llm.arrays import split_batches
from lakeway.workspace import MaterializedResult, unique_name

ROW_KEY = ("doc_id", "text_hash")

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Kept well below a power of two: a batch includes the row that exceeds this limit, and Arrow buffers grow by doubling.
MAX_ARROW_BATCH_BYTES = 3 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``MAX_ARROW_BATCH_BYTES``, unless the session already sets a limit.

    By default a batch of texts can reach 64 MB. Each task holds several off-heap copies, and executors retain much
    of that memory afterwards. The setting is left on the session because results may be evaluated lazily.
    """
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, MAX_ARROW_BATCH_BYTES)


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and a non-null ``text``, and limit the session's Arrow batch size."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )


def join_annotations(
    docs: DataFrame, annotations: MaterializedResult, how: str
) -> tuple[DataFrame, str]:
    """Join ``annotations`` on the row key as one uniquely named struct column. Return the result and that name."""
    struct_col = unique_name("findings")
    hash_col = unique_name("text_hash")
    lookup_df = annotations.lookup.select(struct("*").alias(struct_col))
    # Hash before the join so that the text is only shuffled if a downstream step reads it.
    hashed_df = docs.withColumn(hash_col, xxhash64(text_or_empty()))
    same_id = col("doc_id").cast("bigint").eqNullSafe(col(f"{struct_col}.doc_id"))
    return (
        hashed_df.join(
            lookup_df, same_id & (col(hash_col) == col(f"{struct_col}.text_hash")), how
        ).drop(hash_col),
        struct_col,
    )


def exclude_rows(docs: DataFrame, rejected: MaterializedResult) -> DataFrame:
    """Return the rows of ``docs`` whose row key is not in ``rejected``."""
    return join_annotations(docs, rejected, "left_anti")[0]


def annotate(docs: DataFrame, annotations: Column) -> DataFrame:
    """Expand the ``annotations`` struct into top-level columns, replacing existing columns with the same names."""
    struct_col = unique_name("findings")
    df = docs.withColumn(struct_col, annotations)
    return (
        df.drop(*df.schema[struct_col].dataType.names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def map_text_batches(
    batch_fn: Callable[[pa.Array], Mapping[str, Any]], ddl: str, column: str = "text"
) -> Column:
    """Apply ``batch_fn`` to size-limited batches of whole texts and return a struct column.

    ``batch_fn`` must return one array for each field in the ``ddl`` schema.
    """
    spark_schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_annotations(texts: pa.Array) -> pa.Array:
        results = (
            batch_fn(chunk["text"])
            for chunk in split_batches([pa.record_batch({"text": texts})], "text")
        )
        return pa.concat_batches(
            [pa.record_batch(dict(result), arrow_schema) for result in results]
        ).to_struct_array()

    # Mark the UDF as nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
    return arrow_udf(compute_annotations, spark_schema).asNondeterministic()(
        text_or_empty(column)
    )
