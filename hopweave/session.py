"""Spark session configuration tuned for iterative graph jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Joins on hub nodes rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Counts must fail on 64-bit overflow instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    # Iterative jobs reuse the same few hundred generated classes, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Each join, sort and aggregate in a task first zeroes a whole memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
    # Row counts of scratch tables arrive as listener events, which a full queue would drop.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    # Recording the Python call site of every column costs milliseconds per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with Spark's defaults."""
    builder = SparkSession.builder.appName("hopweave").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
