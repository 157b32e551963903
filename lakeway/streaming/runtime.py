"""Shared streaming utilities: the file source, the micro-batch runner and tables that persist across applications.

Each job keeps its tables and checkpoint in one ``folder`` and resumes when restarted on that folder.
Spark replays the last batch after a failure, so every batch handler must be idempotent, whether its
earlier attempt wrote none, some or all of its output. No job uses a watermark,
because late-arriving rows must not be dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeway.sources.catalog import create_namespace, quote_identifier, quote_literal
from lakeway.workspace import resolve_hadoop_path, new_folder_path, unique_name


def read_file_stream(
    spark: SparkSession,
    pattern: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that match ``pattern``, reading each exactly once."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips files more than a week older than the newest one, which can exclude copied files.
    return reader.option("maxFileAge", "36500d").parquet(pattern)


@dataclass(frozen=True)
class StreamStore:
    """The storage location of a job's state and the ``namespace`` in which its tables are registered.

    With a trigger ``interval`` such as "1 minute" the job keeps running; otherwise it stops once it has caught up.
    """

    folder: str
    namespace: str
    interval: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> StreamStore:
        """Return a new, empty store in the shared folder."""
        return cls(new_folder_path(spark, label), unique_name(label))

    def table(self, name: str) -> str:
        """Return the qualified name of one of the job's tables."""
        return f"{self.namespace}.{name}"

    def open_table(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType | str,
        partition: str | None = None,
    ) -> str:
        """Register an external table over its subfolder, including any data written by an earlier application.

        Raises ``ValueError`` if that data uses a different ``partition`` column, as its rows would not be visible.
        """
        create_namespace(spark, self.namespace, f"{self.folder}/namespaces")
        schema_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
        table, (fs, location) = self.table(name), resolve_hadoop_path(
            spark, f"{self.folder}/{name}"
        )
        fs.mkdirs(location)
        entries = (status.getPath().getName() for status in fs.listStatus(location))
        if (
            existing_partition := next(
                (entry.partition("=")[0] for entry in entries if "=" in entry),
                partition,
            )
        ) != partition:
            raise ValueError(
                f"{location} is partitioned by {existing_partition}, not by {partition}."
            )
        if not spark.catalog.tableExists(table):
            partition_clause = f"PARTITIONED BY ({partition})" if partition else ""
            spark.sql(f"""
                CREATE TABLE {quote_identifier(table)} ({schema_ddl}) USING parquet {partition_clause}
                LOCATION {quote_literal(location.toString())}""")
            if partition:
                spark.catalog.recoverPartitions(table)
        return table

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_handler(batch_df, batch_id)`` for each micro-batch, resuming from this store's checkpoint."""
        spark = stream_df.sparkSession

        def process_and_refresh(batch_df: DataFrame, batch_id: int) -> None:
            batch_handler(batch_df, batch_id)
            # Batches run in a separate session, so the file listings cached in the caller's session are stale.
            for table in spark.sql(
                f"SHOW TABLES IN {quote_identifier(self.namespace)}"
            ).collect():
                if not table.isTemporary:
                    spark.catalog.refreshTable(self.table(table.tableName))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_and_refresh)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
