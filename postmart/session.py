"""SparkSession builders for the CLI. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, a cached batch keeps every shuffle partition and writes one file for each.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike the default INT96, this lets timestamp predicates skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Limit the image batches sent to the detector by byte size as well as row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The weekly job compiles several hundred classes, and streams reuse theirs in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    merged_settings = {**SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def build_local_session(
    app_name: str, cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session sized for the given number of cores."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": str(cores),
        # On local disk, listing thousands of daily partitions is faster than launching a job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }
    return build_session(app_name, {**local_settings, **(settings or {})})
