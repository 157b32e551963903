"""Materialize intermediate results so that they survive executor loss.

All results are written to the shared folder set by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_LIMIT_BYTES = 16 << 20
OBSERVATION_WAIT_SECONDS = 60.0
_WORD_BYTES = "8L"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="lakeway-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name(label: str) -> str:
    """Return ``label`` with a unique random suffix."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def scratch_root(spark: SparkSession) -> str:
    """Return this library's subfolder of the shared folder."""
    return f"{shared_folder(spark)}/lakeway"


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder without creating it."""
    return f"{scratch_root(spark)}/{unique_name(label)}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop file system for ``path`` and the fully qualified path.

    On a cluster, a path relative to the driver's working directory is rejected because executors cannot access it.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    is_driver_local = not hadoop_path.isAbsolute() and fs.getUri().getScheme() == "file"
    if is_driver_local and not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"{path} lies on this machine only. Name a folder that every executor can reach."
        )
    return fs, fs.makeQualified(hadoop_path)


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: dict[str, Any]

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame for the lookup side of a join, with a broadcast hint if it is within the size limit."""
        return (
            broadcast(self.frame)
            if self.size_bytes <= BROADCAST_LIMIT_BYTES
            else self.frame
        )


@dataclass(frozen=True)
class ScratchTable(MaterializedResult):
    """A result written to a dedicated folder by ``write_scratch``."""

    _folder: str

    def release(self) -> None:
        """Delete the table's files. No pending computation may still depend on them."""
        fs, path = resolve_hadoop_path(self.frame.sparkSession, self._folder)
        fs.delete(path, True)


def checkpoint(frame: DataFrame, **metrics: Column) -> MaterializedResult:
    """Materialize ``frame`` and truncate its lineage. ``metrics`` are aggregates observed in the same pass."""
    shared_folder(frame.sparkSession)
    observation = Observation()
    metric_cols = _metric_columns(frame, metrics)
    # Without fresh attribute IDs, Spark can fail to join a checkpoint back to its source table.
    checkpointed_df = (
        frame.observe(observation, *metric_cols).toDF(*frame.columns).checkpoint()
    )
    observed = get_observed_metrics(observation, checkpointed_df, metric_cols)
    return MaterializedResult(
        checkpointed_df, observed.pop("rows"), observed.pop("size_bytes") or 0, observed
    )


def write_scratch(frame: DataFrame, **metrics: Column) -> ScratchTable:
    """Like ``checkpoint``, but write Parquet. Use for large results and for state passed between iterations.

    A checkpoint inherits the size estimate of its plan. Joins multiply estimates, so in a loop
    their digit count grows exponentially until planning stalls. A file scan reports its actual size.
    """
    spark = frame.sparkSession
    folder = new_folder_path(spark, "scratch")
    observation = Observation()
    metric_cols = _metric_columns(frame, metrics)
    frame.observe(observation, *metric_cols).write.parquet(folder)
    written_df = spark.read.schema(frame.schema).parquet(folder)
    observed = get_observed_metrics(observation, written_df, metric_cols)
    return ScratchTable(
        written_df,
        observed.pop("rows"),
        observed.pop("size_bytes") or 0,
        observed,
        folder,
    )


def read_scratch_tables(tables: Sequence[ScratchTable]) -> DataFrame:
    """Read one or more scratch tables with the same schema in a single scan."""
    first_df = tables[0].frame
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table._folder for table in tables)
    )


def measure_table(frame: DataFrame) -> MaterializedResult:
    """Return an already materialized table with its row count and estimated size."""
    return MaterializedResult(
        frame,
        *(value or 0 for value in frame.agg(*_metric_columns(frame, {})).first()),
        {},
    )


def get_observed_metrics(
    observation: Observation, written_df: DataFrame, metric_cols: Sequence[Column]
) -> dict[str, Any]:
    """Return the metrics that ``observation`` collected during a completed write.

    Spark reports them through an event that a busy listener queue may drop. On timeout,
    ``metric_cols`` are recomputed from ``written_df``.
    """
    deadline = time.monotonic() + OBSERVATION_WAIT_SECONDS
    future = observation._jo.future()
    while not future.isCompleted():
        if time.monotonic() >= deadline:
            return written_df.agg(*metric_cols).first().asDict()
        time.sleep(0.002)
    return dict(observation.get)


def _metric_columns(frame: DataFrame, metrics: dict[str, Column]) -> list[Column]:
    row_size_sql = " + ".join(
        _size_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    return [
        F.expr("count(1) AS rows"),
        F.expr(f"sum({row_size_sql}) AS size_bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ]


def _size_sql(expr: str, kind: DataType) -> str:
    """Return a SQL expression that estimates the size in bytes of ``expr`` in a Spark row."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"{_WORD_BYTES} + coalesce(octet_length({expr}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            _size_sql(f"{expr}.`{field.name}`", field.dataType) for field in kind
        )
    if isinstance(kind, ArrayType):
        item_size = _size_sql("item", kind.elementType)
        is_variable_width = "item" in item_size
        total_size = (
            f"aggregate({expr}, 0L, (sum, item) -> sum + {item_size})"
            if is_variable_width
            else f"array_size({expr}) * ({item_size})"
        )
        return f"{_WORD_BYTES} + coalesce({total_size}, 0)"
    if isinstance(kind, MapType):
        keys_size = _size_sql(f"map_keys({expr})", ArrayType(kind.keyType))
        return f"{keys_size} + {_size_sql(f'map_values({expr})', ArrayType(kind.valueType))}"
    return _WORD_BYTES
