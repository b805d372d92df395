"""DataFrame size estimates and the thresholds for broadcasting, salting and repartitioning."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class IntSetting(NamedTuple):
    """An integer Spark configuration setting with a default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum on-disk size and row count for the broadcast side of a join.
BROADCAST_BYTES = IntSetting("spark.postmart.broadcastBytes", 10 * 2**20)
BROADCAST_ROWS = IntSetting("spark.postmart.broadcastRows", 1_000_000)

# A join key with more rows than this is salted across several tasks.
ROWS_PER_TASK = IntSetting("spark.postmart.rowsPerTask", 250_000)

# Skip the row count job for inputs no larger than this fraction of the byte limit.
_UNCOUNTED_FRACTION = 0.05


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filters."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast limits.

    The row count is also checked, because files can be highly compressed.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    max_bytes = BROADCAST_BYTES.of(spark)
    if size_bytes > max_bytes:
        return False
    return (
        size_bytes <= max_bytes * _UNCOUNTED_FRACTION
        or df.count() <= BROADCAST_ROWS.of(spark)
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether the source files of ``df`` are too small for a scan to use every core."""
    spark = df.sparkSession
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    largest_bytes = max(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )
    return (
        largest_bytes
        < spark.sparkContext.defaultParallelism * spark._jconf.filesOpenCostInBytes()
    )


def repartition_if_small(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Spark reads a few megabytes in a single task. Larger inputs are already partitioned by the
    scan and are not shuffled.
    """
    if df.isStreaming or not is_small_input(df):
        return df
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )
