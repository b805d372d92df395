"""Streaming job queries. Each replays a table in several batches, restarting after each batch."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postmart.functions.times import utc_day
from postmart.operators.detections import summarise_images
from postmart.operators.engagement import compute_engagement_growth
from postmart.plans.warehouse import Warehouse
from postmart.queries.marts import CHANNEL_STATISTICS
from postmart.queries.replay import replay, replay_in_order
from postmart.queries.snapshot import AS_OF, Snapshot
from postmart.reports.search import SearchMatcher, summarise_matches
from postmart.sources.detection_csv import CSV_COLUMNS
from postmart.streaming import images, messages


def stream_load_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lake files in arrival order and return the inserted rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    replay_in_order(
        snapshot["lake_files"],
        lambda files: messages.load_lake_files(files, warehouse, AS_OF),
        order=["modified_at", "file_path"],
    )
    return warehouse.raw_messages.history().select(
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


def stream_latest_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per fetched message, with its view growth since the first fetch."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    replay(
        snapshot["fetched_messages"],
        lambda fetched: messages.track_engagement(fetched, warehouse),
        split_by="fetch_id",
    )
    return compute_engagement_growth(warehouse.latest_engagement.read())


def stream_staging_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw messages into staged and quarantined rows, and count both by load date."""
    warehouse = _replay_messages(Snapshot(spark, data_dir), messages.split_staging)
    load_day = F.coalesce(utc_day("loaded_at").cast("string"), F.lit("unknown"))
    staged = warehouse.staged_messages.read().select(
        load_day, F.lit("staged"), "channel_type"
    )
    rejected = warehouse.quarantine.read().select(load_day, "reason", F.lit("none"))
    outcomes = staged.union(rejected).toDF("load_day", "outcome", "channel_type")
    return outcomes.groupBy(*outcomes.columns).agg(F.count("*").alias("row_count"))


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's daily activity after replaying the raw message stream."""
    warehouse = _replay_messages(
        Snapshot(spark, data_dir), messages.track_daily_activity
    )
    return warehouse.daily_activity.read()


def stream_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's statistics and latest message after replaying the raw messages."""
    warehouse = _replay_messages(Snapshot(spark, data_dir), messages.track_channels)
    latest_message_id = F.col("latest.message_id").alias("latest_message_id")
    return warehouse.live_channels.read().select(*CHANNEL_STATISTICS, latest_message_id)


def stream_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly term counts after replaying the raw message stream."""
    return _replay_messages(
        Snapshot(spark, data_dir), messages.track_terms
    ).monthly_terms.read()


def stream_search_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match saved searches against the raw message stream and summarise the matches per search."""
    snapshot = Snapshot(spark, data_dir)
    searches = SearchMatcher(snapshot["report_requests"])
    warehouse = _replay_messages(
        snapshot, partial(messages.watch_searches, searches=searches)
    )
    return summarise_matches(searches, warehouse.search_matches.read())


def stream_upsert_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert detector results that arrive out of order, and return the stored detections."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    replay(
        snapshot["detector_results"],
        lambda results: images.merge_results(results, warehouse, AS_OF),
        split_by="result_id",
    )
    return warehouse.raw_detections.read().select(
        *CSV_COLUMNS, "detected_at", "last_result_id"
    )


def stream_detection_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detection fact table from the detection stream and the stored message marts."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse("dim_channels", "fct_messages")
    replay(
        snapshot["raw_detections"],
        lambda detections: images.append_detection_facts(detections, warehouse),
        split_by="row_id",
    )
    return warehouse.fct_image_detections.read().select(
        "row_id",
        "detection_key",
        "message_id",
        "channel_key",
        "date_key",
        "detected_class",
        "confidence_score",
        "image_category",
        "object_group",
        "view_count",
        "channel_type",
    )


def _replay_messages(
    snapshot: Snapshot, job: Callable[..., DataStreamWriter]
) -> Warehouse:
    warehouse = snapshot.warehouse()
    replay(
        snapshot["raw_messages"],
        lambda raw: job(raw, warehouse, AS_OF),
        split_by="row_id",
    )
    return warehouse
