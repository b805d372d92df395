"""Queries that build and refresh the staging view and the star schema."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.functions.text import clean_label
from postmart.functions.times import timestamp_literal
from postmart.operators.dimensions import build_channel_dimension
from postmart.plans import incremental, marts
from postmart.plans.warehouse import Warehouse
from postmart.queries.snapshot import AS_OF, Snapshot
from postmart.schemas import column_names
from postmart.storage.scratch import create_literal_df
from postmart.storage.table import new_label

# Incremental jobs treat messages loaded within this lookback window as the new batch.
LATEST_LOADS = timedelta(days=7)

CHANNEL_STATISTICS = (
    "channel_key",
    "channel_name",
    "channel_type",
    "first_post_date",
    "last_post_date",
    "total_posts",
    "avg_views",
    "avg_forwards",
    "total_images",
    "total_text_posts",
)

# SQL aggregates reported for each model alongside its row count: total views and latest date.
_KEYED_DAY = "to_date(string(max(date_key)), 'yyyyMMdd')"
_MODEL_FIGURES = {
    "stg_messages": "sum(view_count), max(message_date_day)",
    "dim_channels": "NULL, max(last_post_date)",
    "dim_dates": f"NULL, {_KEYED_DAY}",
    "fct_messages": f"sum(view_count), {_KEYED_DAY}",
    "fct_image_detections": f"sum(view_count), {_KEYED_DAY}",
}
_PHASES = (
    "phase int, model_name string, row_count bigint, total_views bigint, last_day date"
)


def stg_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the staging view of valid, cleaned messages with their channel type."""
    marts.create_staging_view(Snapshot(spark, data_dir).warehouse(), AS_OF)
    return spark.table(marts.STAGING_VIEW)


def dim_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the channel dimension and return it without the sums stored for incremental merges."""
    warehouse = Snapshot(spark, data_dir).warehouse("dim_channels")
    return warehouse.dim_channels.read().drop("view_sum", "forward_sum")


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension and return it."""
    return Snapshot(spark, data_dir).warehouse("dim_dates").dim_dates.read()


def fct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the message fact table and return it."""
    return (
        Snapshot(spark, data_dir)
        .warehouse("dim_channels", "fct_messages")
        .fct_messages.read()
    )


def fct_image_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the detection fact table and return it."""
    warehouse = Snapshot(spark, data_dir).warehouse(
        "dim_channels", "fct_image_detections"
    )
    return warehouse.fct_image_detections.read().drop("row_id")


def fct_product_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the offer fact table, with price, product, strength and form, and return it."""
    warehouse = Snapshot(spark, data_dir).warehouse()
    marts.rebuild_offer_fact(warehouse, AS_OF)
    return warehouse.fct_product_offers.read()


def publish_named_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts to the catalog and return their metrics as read by a separate session.

    Metrics are recorded after the initial build, a late load and each of two partial rebuilds.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    database = f"marts_{new_label()}"
    reader_session = spark.newSession()
    raw_df = warehouse.raw_messages.read()
    is_before_cutoff = F.col("message_date") < timestamp_literal(AS_OF - LATEST_LOADS)
    metric_rows = []

    def run_phase(phase: int, *marts_to_rebuild: str) -> None:
        for name in marts_to_rebuild:
            marts.rebuild_mart(warehouse, name, AS_OF)
        query = " UNION ALL ".join(
            f"SELECT {phase}, '{name}', count(*), {metrics_sql} FROM {database}.{name}"
            for name, metrics_sql in _MODEL_FIGURES.items()
        )
        metric_rows.extend(
            reader_session.sql(query).toDF(*column_names(_PHASES)).collect()
        )

    warehouse.raw_messages.replace(raw_df.filter(is_before_cutoff))
    marts.publish(warehouse, database, AS_OF)
    try:
        run_phase(1, *marts.MARTS)
        Warehouse(spark, warehouse.root).raw_messages.append(
            raw_df.filter(~is_before_cutoff.eqNullSafe(True))
        )
        run_phase(2)
        run_phase(3, "dim_dates")
        run_phase(4, "dim_channels", "fct_messages", "fct_image_detections")
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
    return create_literal_df(spark, metric_rows, _PHASES)


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and validate all five models. Return one row per model with the validation status."""
    report = marts.refresh_marts(Snapshot(spark, data_dir).warehouse(), AS_OF)
    return create_literal_df(spark, report.per_model(), report.SCHEMA)


def backfill_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write earlier loads by day, backfill the latest loads and report the changes per day."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    staged_df = snapshot.messages()
    incremental.add_messages_by_day(
        warehouse, staged_df.filter(_is_earlier_load()), "earlier-loads"
    )
    incremental.add_messages_by_day(
        warehouse, staged_df.filter(~_is_earlier_load()), "latest-loads"
    )

    change_type = F.when(F.col("rows_before") == 0, "new").when(
        F.col("rows_added") == 0, "untouched"
    )
    return (
        warehouse.messages_by_day.read()
        .groupBy("message_date_day")
        .agg(
            F.count_if(_is_earlier_load()).alias("rows_before"),
            F.count_if(~_is_earlier_load()).alias("rows_added"),
            F.sum("view_count").alias("total_views"),
            F.count_distinct("channel_name").alias("channel_count"),
        )
        .withColumn("change_kind", change_type.otherwise("extended"))
    )


def incremental_channel_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel dimension from earlier loads, then merge the latest loads into it."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    staged_df = snapshot.staged()
    warehouse.dim_channels.replace(
        build_channel_dimension(staged_df.filter(_is_earlier_load()), AS_OF)
    )
    batch_df = staged_df.filter(~_is_earlier_load())
    merged_df = incremental.update_channel_dimension(warehouse, batch_df, AS_OF)
    return merged_df.select(*CHANNEL_STATISTICS, "posts_added", "change_kind")


def refresh_engagement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update view and forward counts from newer fetches. Return one row per changed raw row."""
    snapshot = Snapshot(spark, data_dir)
    changed_df = incremental.refresh_engagement(
        snapshot.warehouse(), snapshot["fetched_messages"]
    )
    return changed_df.select(
        "row_id",
        clean_label("channel_name").alias("channel_name"),
        "message_id",
        "old_views",
        F.col("views").alias("new_views"),
        "old_forwards",
        F.col("forwards").alias("new_forwards"),
        "fetched_at",
    )


def _is_earlier_load() -> Column:
    return F.col("loaded_at").isNotNull() & (
        F.col("loaded_at") < timestamp_literal(AS_OF - LATEST_LOADS)
    )
