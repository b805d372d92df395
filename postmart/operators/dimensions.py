"""The channel and date dimension tables."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.functions.keys import date_key, surrogate_key
from postmart.functions.numbers import rounded_ratio
from postmart.functions.text import display_name
from postmart.functions.times import utc_date, day_of_week, timestamp_literal

CHANNEL_GRAIN = ("channel_name", "channel_type")

# The calendar runs from CALENDAR_START to one year after the as-of date. Within those bounds,
# the date dimension covers the date range of the messages, padded on both sides.
CALENDAR_START = date(2020, 1, 1)
DAYS_BEFORE_FIRST_POST = 1
DAYS_AFTER_LAST_POST = 30

# Day and month names are padded with spaces to this width.
_NAME_WIDTH = 9

_ADDITIVE_MEASURES = (
    "total_posts",
    "view_sum",
    "forward_sum",
    "total_images",
    "total_text_posts",
)


def aggregate_channel_totals(staged: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate exact totals and first and last post dates per channel name and type."""
    return staged.groupBy(*CHANNEL_GRAIN).agg(
        F.min("message_date_day").alias("first_post_date"),
        F.max("message_date_day").alias("last_post_date"),
        F.count("*").alias("total_posts"),
        F.sum("view_count").alias("view_sum"),
        F.sum("forward_count").alias("forward_sum"),
        F.count_if("has_image").alias("total_images"),
        F.count_if("has_text").alias("total_text_posts"),
        *extra_aggs,
    )


def build_channel_dimension_from_totals(
    totals: DataFrame, as_of: datetime
) -> DataFrame:
    """Build dimension rows from channel totals, keeping sums to avoid rounding drift in merges."""

    def avg_per_post(sum_column: str) -> Column:
        return rounded_ratio(F.col(sum_column), F.col("total_posts"), 2).cast(
            "decimal(12,2)"
        )

    return totals.withColumns(
        {
            "channel_key": surrogate_key("channel_name"),
            "channel_display_name": display_name("channel_name"),
            "active_days": F.datediff("last_post_date", "first_post_date"),
            "avg_views": avg_per_post("view_sum"),
            "avg_forwards": avg_per_post("forward_sum"),
            "updated_at": timestamp_literal(as_of),
        }
    )


def build_channel_dimension(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Build one row per channel name and type, with a stable surrogate key and post statistics."""
    return build_channel_dimension_from_totals(aggregate_channel_totals(staged), as_of)


def merge_channel_dimension(
    dimension: DataFrame, batch: DataFrame, as_of: datetime
) -> DataFrame:
    """Merge a batch of staged messages into the dimension without rereading earlier messages."""
    batch_totals = aggregate_channel_totals(batch)
    combined_totals = dimension.select(*batch_totals.columns).unionByName(batch_totals)
    return build_channel_dimension_from_totals(
        merge_channel_totals(combined_totals), as_of
    )


def merge_channel_totals(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial ``aggregate_channel_totals`` results into one row per channel name and type."""
    return totals.groupBy(*CHANNEL_GRAIN).agg(
        F.min("first_post_date").alias("first_post_date"),
        F.max("last_post_date").alias("last_post_date"),
        *[F.sum(name).alias(name) for name in _ADDITIVE_MEASURES],
        *extra_aggs,
    )


def build_date_dimension(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Build one row per day, without gaps, over the padded range of ``message_date_day``."""
    today = F.lit(utc_date(as_of))
    calendar_end = F.date_sub(F.add_months(today, 12), 1)
    start_date = F.greatest(
        F.date_sub("first_post", DAYS_BEFORE_FIRST_POST), F.lit(CALENDAR_START)
    )
    end_date = F.least(F.date_add("last_post", DAYS_AFTER_LAST_POST), calendar_end)
    date_spine = (
        messages.agg(
            F.min("message_date_day").alias("first_post"),
            F.max("message_date_day").alias("last_post"),
        )
        .filter(F.col("first_post").isNotNull() & (start_date <= end_date))
        .select(F.explode(F.sequence(start_date, end_date)).alias("full_date"))
    )

    day = F.col("full_date")
    return date_spine.select(
        date_key(day).alias("date_key"),
        day,
        F.dayofmonth(day).alias("day_of_month"),
        day_of_week(day).alias("day_of_week"),
        F.rpad(F.date_format(day, "EEEE"), _NAME_WIDTH, " ").alias("day_name"),
        F.date_format(day, "EEE").alias("day_name_short"),
        F.weekofyear(day).alias("week_of_year"),
        F.trunc(day, "week").alias("week_start_date"),
        F.month(day).alias("month_number"),
        F.rpad(F.date_format(day, "MMMM"), _NAME_WIDTH, " ").alias("month_name"),
        F.date_format(day, "MMM").alias("month_name_short"),
        F.trunc(day, "month").alias("month_start_date"),
        F.quarter(day).alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(day)).alias("quarter_name"),
        F.trunc(day, "quarter").alias("quarter_start_date"),
        F.year(day).alias("year_number"),
        is_weekend(day).alias("is_weekend"),
        (~is_weekend(day)).alias("is_weekday"),
        (day == today).alias("is_today"),
    )


def is_weekend(day: Column | str) -> Column:
    return day_of_week(day).isin(0, 6)
