"""Replay a stored table through a streaming job to backfill that job's output tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postmart.storage.scratch import create_scratch_folder
from postmart.streaming.runner import run_available_now, read_parquet_stream

NUM_BATCHES = 3

StreamJob = Callable[[DataFrame], DataStreamWriter]


def replay(
    df: DataFrame, job: StreamJob, split_by: str, num_batches: int = NUM_BATCHES
) -> None:
    """Stream all rows to ``job`` unchanged, in batches hash-partitioned by ``split_by``."""
    _replay_batches(df, F.pmod(F.xxhash64(split_by), num_batches), job, num_batches)


def replay_in_order(
    df: DataFrame, job: StreamJob, order: Sequence[str], num_batches: int = NUM_BATCHES
) -> None:
    """Stream all rows to ``job`` unchanged, in ascending batches range-partitioned by ``order``."""
    partitions_per_batch = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // num_batches + 1
    )
    partitioned_df = df.repartitionByRange(num_batches * partitions_per_batch, *order)
    _replay_batches(
        partitioned_df,
        F.floor(F.spark_partition_id() / partitions_per_batch),
        job,
        num_batches,
    )


def _replay_batches(
    df: DataFrame, batch_id_col: Column, job: StreamJob, num_batches: int
) -> None:
    """Process one batch at a time. The stream stops after each and resumes from its checkpoint."""
    spark = df.sparkSession
    checkpoint_path = create_scratch_folder(spark).path
    with create_scratch_folder(spark) as folder:
        batched_df = df.withColumn("delivery", batch_id_col)
        batched_df.write.parquet(f"{folder.path}/waiting", partitionBy="delivery")
        for batch_id in range(num_batches):
            if folder.holds(f"waiting/delivery={batch_id}"):
                folder.rename(f"waiting/delivery={batch_id}", f"landed/{batch_id}")
                run_available_now(
                    job(read_parquet_stream(spark, f"{folder.path}/landed", df.schema)),
                    checkpoint_path,
                )
