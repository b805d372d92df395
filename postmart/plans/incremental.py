"""Jobs that update tables incrementally from a batch, without a full rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.operators.dimensions import CHANNEL_GRAIN, merge_channel_dimension
from postmart.operators.engagement import compute_engagement_updates
from postmart.plans.warehouse import Warehouse
from postmart.storage.scratch import materialize


def add_messages_by_day(warehouse: Warehouse, batch: DataFrame, label: str) -> None:
    """Append staged messages, including late arrivals, to their ``messages_by_day`` partitions.

    Existing files are never rewritten. Idempotent: a batch whose label was applied is skipped.
    """
    warehouse.messages_by_day.append(batch, label)


def update_channel_dimension(
    warehouse: Warehouse, batch: DataFrame, as_of: datetime, label: str | None = None
) -> DataFrame:
    """Atomically merge a batch of staged messages into the stored channel dimension.

    Returns the updated dimension, with each row's ``posts_added`` and ``change_kind``.
    """
    table = warehouse.dim_channels
    version, previous = table.version(), table.read()
    table.replace(merge_channel_dimension(previous, batch, as_of), label, version)

    previous_counts = previous.select(
        *CHANNEL_GRAIN, F.col("total_posts").alias("posts_before")
    )
    posts_added = F.col("total_posts") - F.coalesce("posts_before", F.lit(0))
    change_type = F.when(F.isnull("posts_before"), "inserted").when(
        posts_added == 0, "kept"
    )
    return (
        table.read()
        .join(previous_counts, list(CHANNEL_GRAIN), "left")
        .withColumns(
            {
                "posts_added": posts_added,
                "change_kind": change_type.otherwise("updated"),
            }
        )
        .drop("posts_before")
    )


def refresh_engagement(warehouse: Warehouse, fetched: DataFrame) -> DataFrame:
    """Atomically upsert newer view and forward counts into the raw message table.

    Only month partitions containing a changed row are rewritten. Returns the changed rows with
    their previous counts.
    """
    raw = warehouse.raw_messages
    version = raw.version()
    updates = materialize(compute_engagement_updates(raw.read(), fetched))
    raw.upsert(updates, after=version)
    return updates
