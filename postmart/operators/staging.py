"""Staging layer: validate and clean raw rows for the marts."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart import schemas
from postmart.functions.text import clean_label
from postmart.functions.times import to_utc, timestamp_literal
from postmart.relational.joins import lookup_join

# Valid channel types, and the default for channels missing from the lookup table.
CHANNEL_TYPES = ("Pharmaceutical", "Cosmetics", "Medical")
DEFAULT_CHANNEL_TYPE = "Medical"

# The rules are SQL strings so that the persistent staging view can share their definitions.
MESSAGE_DAY_SQL = "date_from_unix_date(int(floor(unix_seconds(message_date) / 86400)))"

# Rejection rules for raw messages, in priority order. No condition evaluates to null.
_REJECTION_RULES = {
    "null_id": "message_id IS NULL",
    "null_date": "message_date IS NULL",
    "future_date": "message_date IS NOT NULL AND message_date > {now}",
    "blank_channel": "channel_name IS NULL OR trim(channel_name) = ''",
    "negative_views": "views IS NOT NULL AND views < 0",
}

_CLEANING_EXPRS = {
    "channel_name": "lower(trim(channel_name))",
    "message_date_day": MESSAGE_DAY_SQL,
    "message_text": "trim(message_text)",
    "message_length": "coalesce(length(trim(message_text)), 0)",
    "has_text": "coalesce(trim(message_text) != '', false)",
    "view_count": "coalesce(views, 0)",
    "forward_count": "coalesce(forwards, 0)",
    "has_image": "coalesce(has_photo, false)",
    "media_type": "coalesce(media_type, 'none')",
}
_CHANNEL_TYPE_SQL = f"coalesce(channel_type, '{DEFAULT_CHANNEL_TYPE}')"


def get_rejection_conditions(as_of: datetime) -> dict[str, Column]:
    """Return the rejection conditions for raw messages, keyed by reason."""
    return {
        name: F.expr(rule.format(now=_as_of_sql(as_of)))
        for name, rule in _REJECTION_RULES.items()
    }


def clean_messages(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Return valid raw messages with cleaned and derived columns. Duplicates are kept.

    Other raw columns, such as ``row_id``, pass through unchanged. Use this directly to avoid
    the join when the channel type is not needed.
    """
    valid_messages = raw.filter(~reduce(or_, get_rejection_conditions(as_of).values()))
    return valid_messages.withColumns(
        {name: F.expr(sql) for name, sql in _CLEANING_EXPRS.items()}
    )


def stage_messages(
    raw: DataFrame, channel_types: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the staging model: cleaned messages joined to their channel type.

    The join key is the untrimmed name, so a known channel with surrounding spaces gets the
    default type. The channel dimension's uniqueness tests surface this case.
    """
    type_lookup = channel_types.select(
        F.col("channel_name").alias("listed_name"), "channel_type"
    )
    keyed = raw.withColumn("listed_name", F.lower("channel_name"))
    return (
        lookup_join(clean_messages(keyed, as_of), type_lookup, ["listed_name"], "left")
        .withColumn("channel_type", F.expr(_CHANNEL_TYPE_SQL))
        .select(*schemas.column_names(schemas.STG_MESSAGES))
    )


def build_staging_sql(raw_table: str, types_table: str, as_of: datetime | None) -> str:
    """Build the SQL equivalent of ``stage_messages``. Uses query time if ``as_of`` is None."""
    exprs = {**_CLEANING_EXPRS, "channel_type": _CHANNEL_TYPE_SQL}
    columns = schemas.column_names(schemas.STG_MESSAGES)
    return f"""
        SELECT {", ".join(f"{exprs.get(name, name)} AS {name}" for name in columns)}
        FROM {raw_table} LEFT JOIN (SELECT channel_name listed_name, channel_type FROM {types_table})
            ON listed_name = lower(channel_name)
        WHERE NOT ({" OR ".join(_REJECTION_RULES.values()).format(now=_as_of_sql(as_of))})"""


def find_rejected_messages(
    raw: DataFrame, as_of: datetime, every_reason: bool = True
) -> DataFrame:
    """Return the raw rows that staging rejects, with their original values and a ``reason``.

    A row appears once per violated rule, or only for the first if ``every_reason`` is false.
    For ``future_date`` rows, ``seconds_ahead`` is how far the message date is past ``as_of``.
    """
    conditions = get_rejection_conditions(as_of)
    reasons = [F.when(condition, F.lit(name)) for name, condition in conditions.items()]
    reason = (
        F.explode(F.array_compact(F.array(*reasons)))
        if every_reason
        else F.coalesce(*reasons)
    )
    micros_ahead = F.unix_micros("message_date") - F.unix_micros(
        timestamp_literal(as_of)
    )
    seconds_ahead = F.call_function("div", micros_ahead, F.lit(1_000_000))
    return (
        raw.filter(reduce(or_, conditions.values()))
        .withColumn("reason", reason)
        .withColumn(
            "seconds_ahead", F.when(F.col("reason") == "future_date", seconds_ahead)
        )
    )


def has_valid_confidence() -> Column:
    """Check that confidence is finite and non-negative.

    Plain comparisons allow predicate pushdown and also exclude NaN.
    """
    return (F.col("confidence") >= 0) & (F.col("confidence") < float("inf"))


def clean_detection_labels(detections: DataFrame) -> DataFrame:
    """Trim and lowercase the channel, class and category of each detection."""
    label_columns = ("channel_name", "detected_class", "image_category")
    return detections.withColumns({name: clean_label(name) for name in label_columns})


def clean_detections(detections: DataFrame) -> DataFrame:
    """Drop detections with a null key or invalid confidence, and normalize the labels."""
    has_key = F.col("image_path").isNotNull() & F.col("detected_class").isNotNull()
    return clean_detection_labels(detections.filter(has_key & has_valid_confidence()))


def _as_of_sql(as_of: datetime | None) -> str:
    return (
        f"TIMESTAMP '{to_utc(as_of).isoformat()}'" if as_of else "current_timestamp()"
    )
