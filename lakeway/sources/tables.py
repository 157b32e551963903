"""Read source tables from a data directory, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeway.sources import schemas

MAP_TABLES = ("map_segments", "map_connectors", "map_places")
TRADE_FILE_PREFIX = "lake_"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table_pattern(data_dir: str, name: str) -> str:
    """Return a glob pattern matching only this table. Streaming sources accept a single file only as a glob."""
    return table_path(data_dir, "{" + name + "}")


def trade_patterns(data_dir: str) -> dict[str, str]:
    """Return the glob pattern of each trade table, keyed by its unqualified table name."""
    return {
        name: table_pattern(data_dir, TRADE_FILE_PREFIX + name)
        for name in schemas.TRADE_SCHEMAS
    }


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


class TradeTables:
    """Look up the eight trade tables by name, in ``data_dir`` if given or else in the current namespace."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None):
        self._spark = spark
        self._data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        if self._data_dir is None:
            return self._spark.table(name)
        path = table_path(self._data_dir, TRADE_FILE_PREFIX + name)
        return self._spark.read.schema(schemas.TRADE_SCHEMAS[name]).parquet(path)
