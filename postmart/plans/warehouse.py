"""Warehouse table definitions: paths, schemas and partitioning."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from postmart import schemas
from postmart.operators.detections import DETECTION_KEY
from postmart.operators.dimensions import CHANNEL_GRAIN
from postmart.operators.loading import MESSAGE_KEY
from postmart.operators.staging import MESSAGE_DAY_SQL
from postmart.relational.sizes import IntSetting
from postmart.sources.detection_csv import CSV_COLUMNS, export_table
from postmart.storage.table import Table

# Number of hash buckets for tables without a date column. Safe to increase at any time.
KEY_PARTITIONS = IntSetting("spark.postmart.keyPartitions", 8)

# Partition facts by month and sort by channel, so single-channel reports skip most row groups.
_FACT_LAYOUT = {
    "partition_by": "month_key",
    "partition_as": "date_key div 100",
    "sort_by": ["channel_key", "message_id"],
}


class Warehouse:
    """The tables under one root folder. A table that has never been written reads as empty.

    ``seeds`` maps raw_messages, raw_detections or channel_types to existing Parquet data used as
    the table's initial contents, so that earlier loads can be reused without copying them.
    """

    def __init__(
        self, spark: SparkSession, root: str, seeds: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        seeds = seeds or {}

        def table(relative_path: str, schema: str, **options) -> Table:
            seed = seeds.get(relative_path.rpartition("/")[2])
            return Table(
                spark, f"{self.root}/{relative_path}", schema, seed=seed, **options
            )

        def partition_by_month(date_expr: str) -> dict:
            month_expr = f"year({date_expr}) * 100 + month({date_expr})"
            return {
                "partition_by": "month_key",
                "partition_as": month_expr,
                "fixed_partitions": True,
            }

        def partition_by_hash(*key_cols: str) -> dict:
            bucket_expr = (
                f"pmod(xxhash64({', '.join(key_cols)}), {KEY_PARTITIONS.of(spark)})"
            )
            return {
                "partition_by": "bucket",
                "partition_as": bucket_expr,
                "sort_by": key_cols,
            }

        self.channel_types = table("raw/channel_types", schemas.CHANNEL_TYPES)
        self.raw_messages = table(
            "raw/raw_messages",
            schemas.STORED_MESSAGES,
            key=["row_id"],
            numbered=True,
            sort_by=MESSAGE_KEY,
            **partition_by_month(MESSAGE_DAY_SQL),
        )
        self.raw_detections = table(
            "raw/raw_detections",
            schemas.STORED_DETECTIONS,
            key=DETECTION_KEY,
            required=CSV_COLUMNS,
            numbered=True,
            **partition_by_hash("image_path"),
        )
        self.image_scores = table("raw/image_scores", schemas.IMAGE_SCORES)
        self.compacted_lake = table(
            "raw/compacted_lake",
            schemas.COMPACTED_LAKE,
            partition_by="lake_day",
            sort_by=["channel_name"],
        )
        self.detection_export = export_table(spark, f"{self.root}/exports/detections")

        self.staged_messages = table("staging/staged_messages", schemas.STG_MESSAGES)
        self.messages_by_day = table(
            "staging/messages_by_day",
            schemas.MESSAGES_BY_DAY,
            partition_by="message_date_day",
            sort_by=["channel_name"],
        )
        self.quarantine = table("staging/quarantine", schemas.QUARANTINE)

        self.dim_channels = table("marts/dim_channels", schemas.DIM_CHANNELS)
        self.dim_dates = table("marts/dim_dates", schemas.DIM_DATES)
        self.fct_messages = table(
            "marts/fct_messages", schemas.FCT_MESSAGES, **_FACT_LAYOUT
        )
        self.fct_image_detections = table(
            "marts/fct_image_detections", schemas.FCT_IMAGE_DETECTIONS, **_FACT_LAYOUT
        )
        self.fct_product_offers = table(
            "marts/fct_product_offers", schemas.FCT_PRODUCT_OFFERS
        )
        self.image_sketches = table("marts/image_sketches", schemas.IMAGE_SKETCHES)

        self.live_channels = table(
            "live/channels", schemas.LIVE_CHANNELS, key=CHANNEL_GRAIN
        )
        self.daily_activity = table(
            "live/daily_activity",
            schemas.DAILY_ACTIVITY,
            key=["channel_name", "activity_date"],
            sort_by=["channel_name"],
            **partition_by_month("activity_date"),
        )
        self.monthly_terms = table(
            "live/monthly_terms",
            schemas.MONTHLY_TERMS,
            key=["month_start_date", "term"],
            partition_by="month_start_date",
            fixed_partitions=True,
        )
        self.latest_engagement = table(
            "live/latest_engagement",
            schemas.LATEST_ENGAGEMENT,
            key=MESSAGE_KEY,
            **partition_by_hash(*MESSAGE_KEY),
        )
        self.seen_readings = table("live/seen_readings", schemas.SEEN_READINGS)
        self.search_matches = table("live/search_matches", schemas.SEARCH_MATCHES)

        self.log_folder = f"{self.root}/logs"
        self.load_log = table("logs/load_log", schemas.LOAD_LOG)
        self.bad_lake_files = table("logs/bad_lake_files", schemas.BAD_LAKE_FILES)
        self.csv_log = table("logs/csv_log", schemas.CSV_LOG)

    def unused_folders(self) -> list[str]:
        """List folders no longer referenced by any table. The library never deletes them."""
        tables = [value for value in vars(self).values() if isinstance(value, Table)]
        return [folder for table in tables for folder in table.unused_folders()]
