"""The message and image detection fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart import schemas
from postmart.functions.keys import date_key, surrogate_key
from postmart.operators.classes import NO_DETECTION, PERSON, PRODUCT_RELATED_CLASSES
from postmart.operators.dimensions import CALENDAR_START
from postmart.operators.staging import clean_detections
from postmart.relational.joins import (
    skew_aware_left_join,
    lookup_join,
    prefilter_by_keys,
)

_MESSAGE_JOIN_KEY = ["channel_key", "message_id"]
_ENGAGEMENT_COLUMNS = ["date_key", "view_count", "forward_count"]


def build_message_fact(staged: DataFrame, channels: DataFrame) -> DataFrame:
    """Build one fact row per staged message and matching channel dimension row.

    A channel name with two dimension rows duplicates its messages, which the data tests report.
    The date dimension covers every staged date from ``CALENDAR_START`` on, so the date key
    needs no join. Earlier messages get a null date key.
    """
    channel_keys = channels.select("channel_name", "channel_key")
    day = F.col("message_date_day")
    return (
        lookup_join(staged, channel_keys, ["channel_name"], "left")
        .withColumn("message_key", surrogate_key("message_id", "channel_name"))
        .withColumn("date_key", F.when(day >= F.lit(CALENDAR_START), date_key(day)))
        .select(*schemas.column_names(schemas.FCT_MESSAGES))
    )


def build_detection_fact(
    detections: DataFrame, channels: DataFrame, messages: DataFrame
) -> DataFrame:
    """Clean detections and enrich them with channel attributes and message engagement.

    Detections with no matching channel or message are kept, with nulls. ``row_id`` references
    the raw detection. The only shuffle is by channel and message id, so a large channel is
    spread across all tasks.
    """
    detected_class = F.col("detected_class")
    engagement = messages.select(*_MESSAGE_JOIN_KEY, *_ENGAGEMENT_COLUMNS)
    channel_lookup = channels.select("channel_name", "channel_key", "channel_type")
    enriched = lookup_join(
        clean_detections(detections), channel_lookup, ["channel_name"], "left"
    )
    return (
        skew_aware_left_join(enriched, engagement, _MESSAGE_JOIN_KEY)
        .withColumns(
            {
                "detection_key": surrogate_key("image_path", "detected_class"),
                "confidence_score": F.round("confidence", 4),
                "has_detection": detected_class != NO_DETECTION,
                "object_group": object_group(detected_class),
            }
        )
        .select(*schemas.column_names(schemas.FCT_IMAGE_DETECTIONS))
    )


def prefilter_message_fact(detections: DataFrame, messages: DataFrame) -> DataFrame:
    """Prefilter the message fact table to rows that may match a small batch of detections."""
    keyed = clean_detections(detections).withColumn(
        "channel_key", surrogate_key("channel_name")
    )
    engagement = messages.select(*_MESSAGE_JOIN_KEY, *_ENGAGEMENT_COLUMNS)
    return prefilter_by_keys(engagement, keyed, _MESSAGE_JOIN_KEY)


def object_group(detected_class: Column) -> Column:
    """Map a detected class to person, no_detection, product_related or other_object."""
    return (
        F.when(detected_class.isin(PERSON, NO_DETECTION), detected_class)
        .when(detected_class.isin(*PRODUCT_RELATED_CLASSES), "product_related")
        .otherwise("other_object")
    )
