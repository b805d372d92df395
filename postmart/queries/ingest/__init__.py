"""Queries for ingesting messages into the data lake and loading them into the raw table."""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.functions.times import timestamp_literal
from postmart.operators import ingest as operators
from postmart.operators.loading import (
    MESSAGE_KEY,
    find_records_to_insert,
    summarise_file_loads,
)
from postmart.plans import ingest as jobs
from postmart.queries.snapshot import AS_OF, Snapshot
from postmart.sources import summaries
from postmart.storage.files import FILE_STATE_COLUMNS, FileTree, to_packed_files
from postmart.storage.scratch import materialize
from postmart.storage.table import new_label

# For load_growing_lake: the fetch-time cutoff of the first merge, and the path for new daily files.
FIRST_MERGE_BEFORE = datetime(2025, 6, 27, 6, tzinfo=timezone.utc)
DAY_FILES = "data/raw/messages"


def shape_message_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert fetched messages to nested lake records with their day and cleaned channel name."""
    return operators.build_lake_records(Snapshot(spark, data_dir)["fetched_messages"])


def read_lake_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flattened, typed records from valid lake files, quarantining invalid files."""
    snapshot = Snapshot(spark, data_dir)
    return jobs.read_lake(snapshot.empty_warehouse(), snapshot.lake())


def ingest_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the fetched messages into the lake and return all lake records."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lake()
    jobs.ingest_messages(lake, snapshot["fetched_messages"])
    return lake.records().select(
        "lake_day",
        "channel_name",
        "message_id",
        "message_date",
        "message_text",
        "views",
        "forwards",
        "has_photo",
        "scraped_at",
        (F.col("origin") == "fetched").alias("is_new"),
    )


def load_lake_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lake into the raw message table and return the updated table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    jobs.load_lake(warehouse, snapshot.lake(), AS_OF)
    return (
        warehouse.raw_messages.read()
        .withColumn("is_new", F.col("origin").isNotNull())
        .drop("row_id", "origin", "file_path", "record_position")
    )


def daily_ingest_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return the inserted rows with their origin."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    label = new_label()
    attempts_df = snapshot["scrape_attempts"]
    fetched_df = snapshot["fetched_messages"]
    jobs.run_daily(warehouse, snapshot.lake(), attempts_df, fetched_df, AS_OF, label)
    return warehouse.raw_messages.rows_of(label).select(
        "message_id",
        "channel_name",
        "message_date",
        "message_text",
        "views",
        "forwards",
        "has_photo",
        "image_local_path",
        "scraped_at",
        "origin",
    )


def load_growing_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added by three incremental loads, with daily files rewritten between them."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    lake = snapshot.lake()
    fetched_df = snapshot["fetched_messages"]

    def run_load(load_no: int) -> DataFrame:
        jobs.load_lake(warehouse, lake, AS_OF, f"load-{load_no}", only_new=True)
        return warehouse.raw_messages.rows_of(f"load-{load_no}").withColumn(
            "load_no", F.lit(load_no)
        )

    inserted_dfs = [run_load(1)]
    is_before_cutoff = F.col("fetched_at") < timestamp_literal(FIRST_MERGE_BEFORE)
    for load_no, batch_filter in ((2, is_before_cutoff), (3, ~is_before_cutoff)):
        jobs.ingest_messages(
            lake, fetched_df.filter(batch_filter), day_files_in=DAY_FILES
        )
        inserted_dfs.append(run_load(load_no))
    return reduce(DataFrame.unionByName, inserted_dfs).select(
        "load_no",
        "file_path",
        "record_position",
        "message_id",
        "channel_name",
        "message_date",
        "message_text",
        "views",
        "forwards",
        "has_photo",
    )


def lake_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dry-run load statistics for each lake file, using only the record keys."""
    snapshot = Snapshot(spark, data_dir)
    entries_df = snapshot.lake().entries()
    keys_df = materialize(
        entries_df.select(*FILE_STATE_COLUMNS, "status", "load_order", *MESSAGE_KEY)
    )
    file_stats_df = summarise_file_loads(
        keys_df, find_records_to_insert(keys_df, snapshot["raw_messages"])
    )
    return file_stats_df.drop("modified_at", "size_bytes")


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake into Parquet partitioned by day and return counts per day and channel."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    jobs.compact_lake(warehouse, snapshot.lake())
    return (
        warehouse.compacted_lake.read()
        .groupBy(F.coalesce("lake_day", F.lit("")).alias("lake_day"), "channel_name")
        .agg(
            F.count_if(F.col("record_position") == 0).alias("source_files"),
            F.count("*").alias("record_count"),
            F.count_distinct("message_id").alias("distinct_ids"),
            F.count_if("media.has_photo").alias("photo_count"),
            F.sum(F.coalesce(F.array_size("entities"), F.lit(0))).alias("entity_count"),
            F.sum(F.coalesce("views", F.lit(0))).alias("total_views"),
        )
    )


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON summary of each ingest run and return its entries, one per channel handle."""
    snapshot = Snapshot(spark, data_dir)
    logs = FileTree(spark, snapshot.empty_warehouse().log_folder)
    summaries.write_summaries(logs, _summarise_snapshot_attempts(snapshot))
    return summaries.parse_summary_entries(summaries.read_summaries(logs))


def ingest_run_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful channels, failed channels, messages and images for each ingest run."""
    return operators.summarise_runs(
        _summarise_snapshot_attempts(Snapshot(spark, data_dir))
    )


def run_summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals of each stored run summary and flag the latest one."""
    return summaries.compute_run_totals(Snapshot(spark, data_dir)["summary_files"])


def keep_ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add one summary file per ingest run to the log folder, then return totals for every file."""
    snapshot = Snapshot(spark, data_dir)
    existing_files_df = to_packed_files(snapshot["summary_files"])
    logs = FileTree(
        spark, snapshot.empty_warehouse().log_folder, existing_files_df, prefix="logs/"
    )
    summaries.write_summaries(logs, _summarise_snapshot_attempts(snapshot))
    written_files_df = logs.listing().select(
        "file_path", summaries.extract_run_id("file_path").alias("run_id")
    )
    totals_df = summaries.compute_run_totals(
        materialize(summaries.read_summaries(logs))
    )
    return written_files_df.join(totals_df, "file_path", "right")


def pending_image_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the photos that have not been downloaded yet."""
    snapshot = Snapshot(spark, data_dir)
    return operators.find_pending_downloads(
        snapshot["fetched_messages"], snapshot["image_files"]
    )


def channel_scrape_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ingest history per channel to identify repeatedly failing or stale channels."""
    snapshot = Snapshot(spark, data_dir)
    return operators.summarise_scrape_health(
        snapshot["scrape_attempts"], snapshot["fetched_messages"]
    )


def _summarise_snapshot_attempts(snapshot: Snapshot) -> DataFrame:
    return operators.summarise_attempts(
        snapshot["scrape_attempts"], snapshot["fetched_messages"]
    )
