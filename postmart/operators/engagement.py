"""Track view and forward counts across repeated snapshots of the same messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.functions.text import clean_label
from postmart.operators.ingest import with_channel_name
from postmart.operators.loading import MESSAGE_KEY
from postmart.relational.grouping import last_per_key
from postmart.relational.joins import lookup_join

FETCH_ORDER = ("fetched_at", "fetch_id")


def compute_engagement_updates(raw: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return updated raw rows for messages whose counts changed in a later snapshot.

    A message's latest snapshot with a valid view count applies to rows scraped before it,
    matched on the normalized channel name. Adds old_views, old_forwards and fetched_at.
    """
    snapshots = with_channel_name(fetched.filter(F.col("views") >= 0)).select(
        F.col("channel_name").alias("clean_name"),
        "message_id",
        *FETCH_ORDER,
        F.col("views").alias("read_views"),
        F.col("forwards").alias("read_forwards"),
    )
    join_keys = ["clean_name", "message_id"]
    same_views = F.col("views").eqNullSafe(F.col("old_views"))
    same_forwards = F.col("forwards").eqNullSafe(F.col("old_forwards"))
    normalized = raw.withColumn("clean_name", clean_label("channel_name"))
    return (
        lookup_join(
            normalized,
            last_per_key(snapshots, join_keys, FETCH_ORDER),
            join_keys,
            "inner",
        )
        .withColumnsRenamed({"views": "old_views", "forwards": "old_forwards"})
        .filter(
            F.col("scraped_at").isNull() | (F.col("scraped_at") < F.col("fetched_at"))
        )
        .withColumn("views", F.col("read_views"))
        .withColumn("forwards", F.coalesce("read_forwards", "old_forwards"))
        .filter(~(same_views & same_forwards))
        .select(*raw.columns, "old_views", "old_forwards", "fetched_at")
    )


def to_engagement_states(fetched: DataFrame) -> DataFrame:
    """Convert each distinct snapshot to an initial aggregation state for its message."""
    snapshots = (
        with_channel_name(fetched)
        .select(*MESSAGE_KEY, *FETCH_ORDER, "views", "forwards", "message_text")
        .distinct()
    )
    return snapshots.select(
        "fetch_id",
        *MESSAGE_KEY,
        F.lit(1).cast("bigint").alias("reading_count"),
        F.struct(*FETCH_ORDER, "views").alias("first_reading"),
        F.struct(*FETCH_ORDER, "views", "forwards", "message_text").alias(
            "last_reading"
        ),
    )


def merge_reading_states(states: DataFrame) -> DataFrame:
    """Merge partial states into one per message. The result is independent of batching."""
    return states.groupBy(*MESSAGE_KEY).agg(
        F.sum("reading_count").alias("reading_count"),
        F.min("first_reading").alias("first_reading"),
        F.max("last_reading").alias("last_reading"),
    )


def compute_engagement_growth(states: DataFrame) -> DataFrame:
    """Return each message's first and last snapshot and the view growth between them."""
    return states.select(
        *MESSAGE_KEY,
        "reading_count",
        F.col("first_reading.fetched_at").alias("first_fetched_at"),
        F.col("last_reading.fetched_at").alias("last_fetched_at"),
        F.col("first_reading.views").alias("first_views"),
        F.col("last_reading.views").alias("last_views"),
        F.col("last_reading.forwards").alias("last_forwards"),
        F.col("last_reading.message_text").alias("last_text"),
    ).withColumn(
        "view_growth", F.col("last_views").cast("bigint") - F.col("first_views")
    )
