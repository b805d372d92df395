"""Convert fetched messages to data lake records and compute scrape metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.functions.text import channel_of_handle
from postmart.functions.times import format_iso, utc_day
from postmart.relational.joins import lookup_join
from postmart.sources.images import build_image_inventory, build_image_path

# The media type that the network client reports for photos.
PHOTO = "MessageMediaPhoto"

LAKE_KEY = ("lake_day", "channel_name", "message_id")


def with_channel_name(df: DataFrame) -> DataFrame:
    """Add ``channel_name``, derived from the channel handle, to fetched messages or attempts."""
    return df.withColumn("channel_name", channel_of_handle("channel_handle"))


def build_lake_records(fetched: DataFrame) -> DataFrame:
    """Build nested lake records from fetched messages that have a date. Duplicates are kept."""
    local_path = build_image_path(F.col("channel_name"), F.col("message_id"))
    return with_channel_name(fetched.filter(_has_date())).select(
        "fetch_id",
        "attempt_id",
        _lake_day().alias("lake_day"),
        "channel_name",
        "message_id",
        format_iso("message_date").alias("date"),
        F.coalesce("message_text", F.lit("")).alias("text"),
        "views",
        "forwards",
        "reply_to_msg_id",
        "from_id",
        F.struct(
            _is_photo().alias("has_photo"),
            F.when(_is_photo() & F.col("download_ok"), local_path).alias("local_path"),
            F.col("media_type").alias("type"),
        ).alias("media"),
        F.coalesce("entities", F.array()).alias("entities"),
        F.col("channel_handle").alias("_raw_channel"),
        format_iso("fetched_at").alias("_scraped_at"),
    )


def find_new_lake_records(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming records whose (day, channel, message id) key is not yet in the lake.

    Only the earliest attempt per key is kept, including any duplicates within that attempt.
    Both sides are reduced to one row per key before the anti join.
    """
    key_columns = list(LAKE_KEY)
    first_attempts = incoming.groupBy(*key_columns).agg(
        F.min("attempt_id").alias("attempt_id")
    )
    new_keys = first_attempts.join(
        existing.select(*key_columns).distinct(), key_columns, "left_anti"
    )
    return lookup_join(incoming, new_keys, [*key_columns, "attempt_id"], "left_semi")


def fetch_aggregates() -> list[Column]:
    """Return aggregate expressions for fetched messages. Undated ones count only as errors.

    The size of the collected date set is bounded by the number of calendar days.
    """
    return [
        F.count_if(_has_date()).alias("total_messages"),
        F.count_if(_has_date() & _is_photo() & F.col("download_ok")).alias(
            "total_images"
        ),
        F.count_if(~_has_date()).alias("error_count"),
        F.sort_array(F.collect_set(_lake_day())).alias("dates_scraped"),
    ]


def summarise_attempts(attempts: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return the latest attempt's metrics or failure reason per run and raw channel handle."""
    attempt_metrics = fetched.groupBy("attempt_id").agg(*fetch_aggregates())
    succeeded = F.col("error_reason").isNull()

    def metric_if_succeeded(name: str, default: Column) -> Column:
        return F.when(succeeded, F.coalesce(name, default)).alias(name)

    return (
        attempts.groupBy("run_id", "channel_handle")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("started_at").alias("last_started_at"),
            F.max("attempt_id").alias("attempt_id"),
            F.max_by("error_reason", "attempt_id").alias("error_reason"),
        )
        .join(attempt_metrics, "attempt_id", "left")
        .select(
            "run_id",
            "channel_handle",
            F.when(succeeded, "success").otherwise("error").alias("status"),
            F.col("error_reason").alias("reason"),
            metric_if_succeeded("total_messages", F.lit(0)),
            metric_if_succeeded("total_images", F.lit(0)),
            metric_if_succeeded("error_count", F.lit(0)),
            metric_if_succeeded("dates_scraped", F.array()),
            "started_at",
            "last_started_at",
        )
    )


def summarise_runs(attempt_summary: DataFrame) -> DataFrame:
    """Return each run's start time, channel counts by outcome, and message and image totals."""
    total_columns = ("total_messages", "total_images")
    return attempt_summary.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.count_if(F.col("status") == "success").alias("channels_ok"),
        F.count_if(F.col("status") != "success").alias("channels_failed"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in total_columns],
    )


def find_pending_downloads(fetched: DataFrame, image_files: DataFrame) -> DataFrame:
    """Return photos from fetched messages that have no file in the image directory yet."""
    photo_fetches = (
        with_channel_name(fetched.filter(_has_date() & _is_photo()))
        .select("channel_name", "message_id", "fetch_id", "download_ok", "fetched_at")
        .distinct()
    )
    photos = photo_fetches.groupBy("channel_name", "message_id").agg(
        build_image_path(F.col("channel_name"), F.col("message_id")).alias(
            "image_path"
        ),
        F.count("*").alias("times_seen"),
        F.count_if(~F.col("download_ok").eqNullSafe(True)).alias("failed_downloads"),
        F.max("fetched_at").alias("last_seen_at"),
    )
    existing_paths = build_image_inventory(image_files).select("image_path")
    return photos.join(existing_paths, "image_path", "left_anti").select(
        *photos.columns
    )


def summarise_scrape_health(attempts: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return each channel's attempt counts, current failure streak and distinct message count."""
    failed = F.col("error_reason").isNotNull()
    attempts = with_channel_name(attempts).withColumn(
        "turn", F.struct("started_at", "attempt_id")
    )
    successes = attempts.filter(~failed)

    last_success = successes.groupBy("channel_name").agg(
        F.max("turn").alias("last_success")
    )
    after_last_success = F.col("last_success").isNull() | (
        F.col("turn") > F.col("last_success")
    )
    attempt_stats = (
        lookup_join(attempts, last_success, ["channel_name"], "left")
        .groupBy("channel_name")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(failed).alias("failed_attempts"),
            F.count_if(after_last_success).alias("failures_in_a_row"),
            F.max("last_success.started_at").alias("last_success_at"),
            F.max_by("error_reason", F.when(failed, F.col("turn"))).alias("last_error"),
        )
    )

    fetched_ids = fetched.select("attempt_id", "message_id")
    attempt_channels = successes.select("attempt_id", "channel_name")
    message_counts = (
        lookup_join(fetched_ids, attempt_channels, ["attempt_id"], "inner")
        .groupBy("channel_name")
        .agg(F.count_distinct("message_id").alias("messages_seen"))
    )
    return attempt_stats.join(message_counts, "channel_name", "left").fillna(
        {"messages_seen": 0}
    )


def _has_date() -> Column:
    return F.col("message_date").isNotNull()


def _is_photo() -> Column:
    return F.col("media_type").eqNullSafe(PHOTO)


def _lake_day() -> Column:
    return utc_day("message_date").cast("string")
