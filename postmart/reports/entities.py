"""Hashtag, mention and URL entities in fetched messages, which the raw table does not store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.functions.text import utf16_span
from postmart.operators.engagement import FETCH_ORDER
from postmart.operators.ingest import with_channel_name
from postmart.operators.loading import MESSAGE_KEY
from postmart.relational.grouping import last_per_key

# Entity types to count, as named by the API client.
ENTITY_TYPES = ("MessageEntityHashtag", "MessageEntityMention", "MessageEntityUrl")


def count_entities(fetched: DataFrame) -> DataFrame:
    """Count spans, messages and channels per entity, using the latest fetch of each message."""
    message_versions = with_channel_name(fetched).select(
        *MESSAGE_KEY, *FETCH_ORDER, "message_text", "entities"
    )
    value = F.lower(utf16_span(F.col("units"), F.col("offset"), F.col("length")))
    spans = (
        last_per_key(message_versions, MESSAGE_KEY, FETCH_ORDER)
        .withColumn("units", F.encode("message_text", "UTF-16BE"))
        .select(*MESSAGE_KEY, "units", F.inline("entities"))
        .filter(F.col("type").isin(*ENTITY_TYPES))
        .select(
            *MESSAGE_KEY,
            F.col("type").alias("entity_type"),
            value.alias("entity_value")
        )
        .filter(F.col("entity_value").isNotNull())
    )
    entity_key = ["entity_type", "entity_value"]
    return (
        spans.groupBy(*entity_key, *MESSAGE_KEY)
        .agg(F.count("*").alias("spans"))
        .groupBy(*entity_key, "channel_name")
        .agg(F.sum("spans").alias("spans"), F.count("*").alias("messages"))
        .groupBy(*entity_key)
        .agg(
            F.sum("spans").alias("span_count"),
            F.sum("messages").alias("message_count"),
            F.count("*").alias("channel_count"),
        )
    )
