"""Build a SparkSession with the recommended settings for this library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# These settings do not affect query results.
RECOMMENDED_SETTINGS = {
    # Optimise skewed joins even when that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A task may chain many small sorts, each of which would otherwise allocate a page of up to 64 MB.
    "spark.buffer.pageSize": "4m",
    # One routing job generates more classes than the default codegen cache of 100 entries holds.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording a Python call site takes several JVM calls for every Column operator.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Observed row counts arrive through this queue, which must not overflow in a burst of task events.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "lakeway", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource configuration come from ``settings`` or spark-submit."""
    conf = SparkConf().setAll(
        list({**RECOMMENDED_SETTINGS, **(settings or {})}.items())
    )
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
