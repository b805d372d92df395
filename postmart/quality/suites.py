"""Data quality check suites for the warehouse tables."""

from datetime import datetime

from postmart.operators.classes import IMAGE_CATEGORIES, NO_DETECTION
from postmart.operators.staging import CHANNEL_TYPES
from postmart.quality.checks import (
    Check,
    accepted_values,
    in_range,
    no_future,
    no_orphans,
    non_negative,
    not_null,
    relationships,
    unique,
)


def model_tests(as_of: datetime) -> list[Check]:
    """Return the 39 checks that gate a refresh of the marts."""
    return [
        *_not_null_checks(
            "stg_messages",
            "message_id",
            "channel_name",
            "message_date",
            "message_date_day",
        ),
        *_not_null_checks(
            "stg_messages", "message_length", "view_count", "forward_count"
        ),
        *_not_null_checks("stg_messages", "has_image", "channel_type"),
        accepted_values("stg_messages", "has_image", (True, False)),
        accepted_values("stg_messages", "channel_type", CHANNEL_TYPES),
        no_future("stg_messages", "message_date", as_of),
        non_negative("stg_messages", "view_count"),
        *_not_null_checks(
            "dim_channels", "channel_key", "channel_name", "channel_type"
        ),
        *_not_null_checks(
            "dim_channels", "first_post_date", "last_post_date", "total_posts"
        ),
        unique("dim_channels", "channel_key"),
        unique("dim_channels", "channel_name"),
        accepted_values("dim_channels", "channel_type", CHANNEL_TYPES),
        *_not_null_checks("dim_dates", "date_key", "full_date", "is_weekend"),
        unique("dim_dates", "date_key"),
        unique("dim_dates", "full_date"),
        *_not_null_checks(
            "fct_messages", "message_key", "message_id", "channel_key", "date_key"
        ),
        *_not_null_checks("fct_messages", "view_count", "has_image", "message_date"),
        unique("fct_messages", "message_key"),
        relationships("fct_messages", "channel_key", "dim_channels"),
        relationships("fct_messages", "date_key", "dim_dates"),
        no_orphans("fct_messages", "channel_key", "dim_channels"),
        in_range(
            "fct_image_detections", "confidence_score", 0, 1, only="has_detection"
        ),
    ]


def detection_fact_tests() -> list[Check]:
    """Return stricter checks for the detection fact, which keeps unmatched detections by design."""
    fact_table = "fct_image_detections"
    return [
        *_not_null_checks(
            fact_table, "detection_key", "channel_key", "date_key", "image_category"
        ),
        unique(fact_table, "detection_key"),
        relationships(fact_table, "channel_key", "dim_channels"),
        relationships(fact_table, "date_key", "dim_dates"),
        accepted_values(fact_table, "image_category", IMAGE_CATEGORIES),
    ]


def source_tests(as_of: datetime) -> list[Check]:
    """Return checks for the raw tables, to catch data issues that staging would mask."""
    channel_cols = ["channel_name"]
    has_detection = f"detected_class <> '{NO_DETECTION}'"
    return [
        *_not_null_checks("raw_messages", "message_id", "channel_name", "message_date"),
        unique("raw_messages", "message_id", within=channel_cols),
        no_future("raw_messages", "message_date", as_of),
        non_negative("raw_messages", "views"),
        non_negative("raw_messages", "forwards"),
        relationships(
            "raw_messages",
            "reply_to_msg_id",
            "raw_messages",
            "message_id",
            channel_cols,
        ),
        relationships(
            "raw_detections", "message_id", "raw_messages", within=channel_cols
        ),
        accepted_values("raw_detections", "image_category", IMAGE_CATEGORIES),
        in_range("raw_detections", "confidence", 0, 1, only=has_detection),
    ]


def channel_list_tests() -> list[Check]:
    """Return checks for the hand-maintained channel list. Duplicate names fan out message joins."""
    return [
        *_not_null_checks("channel_types", "channel_name", "channel_type"),
        unique("channel_types", "channel_name"),
        accepted_values("channel_types", "channel_type", CHANNEL_TYPES),
    ]


def _not_null_checks(table: str, *columns: str) -> list[Check]:
    return [not_null(table, column) for column in columns]
