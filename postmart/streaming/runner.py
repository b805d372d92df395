"""Run streaming jobs with exactly-once writes to the warehouse.

Each job in this package takes a streaming DataFrame and returns a writer for
``run_available_now``. Run it on a schedule with a fresh as-of time, since messages dated after
that time are rejected.

On restart, Spark replays the unfinished batch with the same batch ID. Its writes therefore use
the same label, and tables skip any that are already committed.

No job sets a watermark: messages count towards their event date however late they arrive.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from postmart.storage.folders import WATCH_OPTIONS, Folder
from postmart.storage.scratch import scratch_scope

# Spark sets this property on the streaming query's thread. It is stable across restarts from the
# same checkpoint, while a fresh query gets a new ID, so labels never collide between queries.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def for_each_batch(
    stream: DataFrame, write_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` with each micro-batch and its write label."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        with scratch_scope():
            write_batch(batch, f"{query_id}.{batch_id}")

    return stream.writeStream.foreachBatch(process_batch)


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that arrive under ``folder`` as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).options(**WATCH_OPTIONS)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(Folder(spark, folder).require())


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data available since the last checkpoint, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
