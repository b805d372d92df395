"""Reports on channel posting times and volume."""

from datetime import datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmart.errors import UnknownChannel
from postmart.functions.numbers import percentage
from postmart.functions.times import (
    utc_date,
    day_of_week,
    timestamp_literal,
    to_utc_timestamp_ntz,
    utc_day,
)
from postmart.operators.dimensions import CALENDAR_START, is_weekend
from postmart.relational.grouping import exact_median, top_per_group
from postmart.relational.joins import lookup_join
from postmart.reports.parameters import ACTIVITY_DAYS, accepted_requests, of_channel

# Number of most recent messages that one ingest run reads per channel.
INGEST_WINDOW = 500

_DAILY_METRICS = ("message_count", "total_views", "image_count")


def daily_activity(messages: DataFrame) -> DataFrame:
    """Aggregate messages, views and images per channel and day, for batch or streaming input."""
    activity_date = F.col("message_date_day").alias("activity_date")
    return messages.groupBy("channel_name", activity_date).agg(*_daily_aggregates())


def merge_daily_activity(counts: DataFrame) -> DataFrame:
    """Merge partial ``daily_activity`` aggregates into one row per channel and day."""
    sums = [F.sum(name).alias(name) for name in _DAILY_METRICS]
    return counts.groupBy("channel_name", "activity_date").agg(*sums)


def channel_activity(
    facts: DataFrame,
    channels: DataFrame,
    as_of: datetime,
    days: int = ACTIVITY_DAYS.default,
    channel: str | None = None,
) -> DataFrame:
    """Return recent daily activity, newest first, with all-time totals for one or all channels.

    A channel without recent messages gets one row with a null date. If several dimension rows
    share a key, its messages are counted once per row, matching a fact-dimension join's fan-out.
    """
    start_date = utc_date(as_of) - timedelta(days=ACTIVITY_DAYS.check(days))
    if channel:
        channels = of_channel(channels, channel)
        channel_row = channels.select("channel_key").first()
        if channel_row is None:
            raise UnknownChannel(f"channel {channel!r} is not in the warehouse")
        facts = facts.filter(F.col("channel_key") == channel_row.channel_key)

    # Group all older messages under a null date, so one scan yields both the daily metrics and
    # the totals, and each window partition below has at most a year of daily rows.
    day = F.col("activity_date")
    post_date = utc_day("message_date")
    channel_window = Window.partitionBy("channel_key")
    periods = (
        facts.groupBy(
            "channel_key",
            F.when(post_date >= F.lit(start_date), post_date).alias("activity_date"),
        )
        .agg(*_daily_aggregates())
        .withColumns(
            {f"all_{name}": F.sum(name).over(channel_window) for name in _DAILY_METRICS}
        )
        .withColumn("recent_days", F.count(day).over(channel_window))
        .filter(day.isNotNull() | (F.col("recent_days") == 0))
    )

    def scale_daily_metric(name: str) -> Column:
        return F.when(day.isNotNull(), F.col(name) * F.col("copies")).otherwise(0)

    return (
        channels.withColumn("copies", F.count("*").over(channel_window))
        .join(periods, "channel_key", "left")
        .select(
            "channel_name",
            "channel_type",
            "total_posts",
            F.coalesce(F.col("all_total_views") * F.col("copies"), F.lit(0)).alias(
                "total_views"
            ),
            F.round("avg_views", 1).cast("double").alias("avg_views_per_post"),
            F.round("avg_forwards", 1).cast("double").alias("avg_forwards_per_post"),
            "first_post_date",
            "last_post_date",
            percentage(F.col("all_image_count"), F.col("all_message_count")).alias(
                "image_rate_pct"
            ),
            day,
            scale_daily_metric("message_count").alias("message_count"),
            scale_daily_metric("total_views").alias("day_views"),
            scale_daily_metric("image_count").alias("image_count"),
        )
        .orderBy("channel_name", "channel_type", day.desc())
    )


def process_activity_requests(
    requests: DataFrame, messages: DataFrame, as_of: datetime
) -> DataFrame:
    """Return daily activity for each valid request, aggregating each channel only once."""
    today = utc_date(as_of)
    valid_requests = accepted_requests(requests, "channel_activity").select(
        "request_id",
        "channel_name",
        F.date_sub(F.lit(today), "effective_days").alias("since"),
    )
    cutoff = datetime.combine(
        today - timedelta(ACTIVITY_DAYS.high), time.min, timezone.utc
    )
    recent = messages.filter(F.col("message_date") >= timestamp_literal(cutoff))
    requested_messages = lookup_join(
        recent, valid_requests.select("channel_name"), ["channel_name"], "left_semi"
    )
    return (
        daily_activity(requested_messages)
        .join(valid_requests, "channel_name")
        .filter(F.col("activity_date") >= F.col("since"))
        .select("request_id", "activity_date", "channel_name", *_DAILY_METRICS)
    )


def build_daily_series(messages: DataFrame) -> DataFrame:
    """Build a zero-filled daily time series per channel, from its first message to its last.

    The windows run over daily aggregates, not messages, so the date range bounds their size.
    """
    active_date = F.col("activity_date")
    day = F.col("full_date")
    next_active_date = F.lead(active_date).over(
        Window.partitionBy("channel_name").orderBy(active_date)
    )
    daily_window = Window.partitionBy("channel_name").orderBy(day)
    return (
        daily_activity(
            messages.filter(F.col("message_date_day") >= F.lit(CALENDAR_START))
        )
        .withColumn("until", F.coalesce(F.date_sub(next_active_date, 1), active_date))
        .withColumn("full_date", F.explode(F.sequence(active_date, "until")))
        .select(
            "channel_name",
            day,
            *[
                F.when(day == active_date, F.col(name)).otherwise(0).alias(name)
                for name in _DAILY_METRICS
            ],
        )
        .withColumns(
            {
                "messages_7d": F.sum("message_count").over(
                    daily_window.rowsBetween(-6, 0)
                ),
                "cumulative_messages": F.sum("message_count").over(daily_window),
            }
        )
    )


def build_calendar_rollup(staged: DataFrame) -> DataFrame:
    """Roll up totals per channel type and across all types by month, quarter, year and all time.

    Messages are pre-aggregated per channel and month, so only those aggregates are exploded.
    """
    additive_metrics = {
        "message_count": F.count("*"),
        "total_views": F.sum("view_count"),
        "total_forwards": F.sum("forward_count"),
        "image_count": F.count_if("has_image"),
        "weekend_count": F.count_if(is_weekend("message_date_day")),
    }
    sums = [F.sum(name).alias(name) for name in additive_metrics]
    period_labels = [
        F.date_format("month", fmt) for fmt in ("yyyy-MM", "yyyy-'Q'Q", "yyyy")
    ]
    return (
        staged.withColumn("month", F.trunc("message_date_day", "month"))
        .groupBy("channel_type", "channel_name", "month")
        .agg(*[metric.alias(name) for name, metric in additive_metrics.items()])
        .withColumn("period_label", F.explode(F.array(*period_labels, F.lit("all"))))
        .withColumn("channel_type", F.explode(F.array("channel_type", F.lit("all"))))
        .groupBy("channel_type", "period_label")
        .agg(
            sums[0], F.count_distinct("channel_name").alias("channel_count"), *sums[1:]
        )
        .withColumn("avg_views", F.col("total_views") / F.col("message_count"))
    )


def summarise_posting_times(staged: DataFrame) -> DataFrame:
    """Return message count, share, mean and median views per channel type, weekday and UTC hour."""
    group_cols = ["channel_type", "day_of_week", "hour_of_day"]
    posts = staged.select(
        "channel_type",
        day_of_week("message_date_day").alias("day_of_week"),
        F.hour(to_utc_timestamp_ntz("message_date")).alias("hour_of_day"),
        "view_count",
    )
    message_count = F.col("row_count")
    channel_type_total = F.sum(message_count).over(Window.partitionBy("channel_type"))
    return exact_median(posts, group_cols, "view_count").select(
        *group_cols,
        message_count.alias("message_count"),
        (message_count / channel_type_total).alias("share"),
        (F.col("total") / message_count).alias("avg_views"),
        F.col("median").alias("median_views"),
    )


def get_latest_messages(messages: DataFrame, limit: int = INGEST_WINDOW) -> DataFrame:
    """Return each channel's latest messages, by default as many as one ingest run reads."""
    output_cols = ("row_id", "message_id", "message_date", "view_count")
    newest_first = [F.desc("message_date"), F.desc("message_id"), F.desc("row_id")]
    posts = messages.select("channel_name", *output_cols)
    ranked = top_per_group(posts, ["channel_name"], newest_first, limit, "recency_rank")
    return ranked.select("channel_name", "recency_rank", *output_cols)


def _daily_aggregates() -> list[Column]:
    return [
        F.count("*").alias("message_count"),
        F.sum("view_count").alias("total_views"),
        F.count_if("has_image").alias("image_count"),
    ]
