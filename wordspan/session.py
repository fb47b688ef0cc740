"""Builds a SparkSession with the recommended settings for this library. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Push IN filters down to Parquet to skip row groups per word; above this many values only min/max is checked.
    "spark.sql.parquet.pushdown.inFilterThreshold": "500",
    # A file stream lists each micro-batch with one task per file, up to this limit.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
    # Without this, checkpoints from a long-running stream accumulate in the shared directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many small steps spend much of their time in codegen. These let them cache and reuse compiled classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "wordspan", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``settings`` extend and override the recommended settings."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
