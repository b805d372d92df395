"""Reply threads: resolve each reply to its root message and aggregate engagement per thread."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.operators.loading import MESSAGE_KEY
from postmart.relational.grouping import first_per_key
from postmart.relational.joins import lookup_join
from postmart.storage.scratch import materialize, materialize_with_metrics


def resolve_thread_roots(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per channel and message id with its ``root_message_id`` and ``depth``.

    Messages are deduplicated by lowest ``row_id``, and ``extra_cols`` come from that row. A message
    whose parent is missing is a root. Root and depth are null if the reply chain leads to a cycle.
    """
    key = list(MESSAGE_KEY)
    projected = messages.select(*key, "row_id", "reply_to_msg_id", *extra_cols)
    nodes = materialize(first_per_key(projected, key, ["row_id"]).drop("row_id"))
    parents = nodes.select("channel_name", F.col("message_id").alias("reply_to_msg_id"))
    all_replies = nodes.filter(F.col("reply_to_msg_id").isNotNull())
    replies = lookup_join(
        all_replies, parents, ["channel_name", "reply_to_msg_id"], "left_semi"
    )

    is_root = F.col("rooted").isNull()
    reached_root = F.col("rooted")
    root = F.when(is_root, F.col("message_id")).when(reached_root, F.col("ancestor"))
    depth = F.when(is_root, 0).when(reached_root, F.col("steps")).cast("int")
    return nodes.join(_resolve_ancestors(replies), key, "left").select(
        *key, root.alias("root_message_id"), depth.alias("depth"), *extra_cols
    )


def summarise_thread_engagement(messages: DataFrame) -> DataFrame:
    """Aggregate size, depth, duration and engagement for each thread with at least one reply."""
    threaded = resolve_thread_roots(
        messages, "message_date", "view_count", "forward_count", "has_image"
    )
    most_viewed_first = F.struct(-F.col("view_count"), "message_id")
    return (
        threaded.filter(F.col("root_message_id").isNotNull())
        .groupBy("channel_name", "root_message_id")
        .agg(
            F.count("*").alias("message_count"),
            F.max("depth").alias("max_depth"),
            F.sum("view_count").alias("total_views"),
            F.sum("forward_count").alias("total_forwards"),
            F.count_if("has_image").alias("image_count"),
            F.min("message_date").alias("first_post_at"),
            F.max("message_date").alias("last_post_at"),
            F.min_by("message_id", most_viewed_first).alias("top_message_id"),
        )
        .filter(F.col("message_count") > 1)
    )


def _resolve_ancestors(replies: DataFrame) -> DataFrame:
    """Find each reply's farthest ``ancestor`` and its distance in ``steps``.

    ``rooted`` is true if that ancestor is a root. Uses pointer jumping: each iteration replaces a
    reply's pointer with its ancestor's, so the iteration count is logarithmic in the maximum depth.
    An iteration materializes only the replies that were still unresolved. Any chain longer than
    ``max_steps`` has a reply at depth ``max_steps - 1``, so once there is no such reply, all
    remaining unresolved replies lead to a cycle.
    """
    current = materialize(
        replies.select(
            *MESSAGE_KEY,
            F.col("reply_to_msg_id").alias("ancestor"),
            F.lit(1).cast("bigint").alias("steps"),
            F.lit(False).alias("rooted"),
        )
    )
    resolved: list[DataFrame] = []
    max_steps = 1
    while True:
        pointers = reduce(DataFrame.unionByName, resolved, current)
        resolved.append(current.filter("rooted"))
        advanced = _advance_pointers(current.filter(~F.col("rooted")), pointers)
        max_steps = 2 * max_steps
        current, metrics = materialize_with_metrics(
            advanced, deepest=F.max(F.when(F.col("rooted"), F.col("steps")))
        )
        if metrics["deepest"] != max_steps - 1:
            return reduce(DataFrame.unionByName, resolved, current)


def _advance_pointers(unresolved: DataFrame, pointers: DataFrame) -> DataFrame:
    """Replace each pointer with its ancestor's pointer. An ancestor with no pointer is a root."""
    ancestor_pointers = pointers.select(
        "channel_name",
        F.col("message_id").alias("ancestor"),
        F.struct("ancestor", "steps", "rooted").alias("above"),
    )
    return lookup_join(
        unresolved, ancestor_pointers, ["channel_name", "ancestor"], "left"
    ).select(
        *MESSAGE_KEY,
        F.coalesce("above.ancestor", "ancestor").alias("ancestor"),
        (F.col("steps") + F.coalesce("above.steps", F.lit(0))).alias("steps"),
        F.coalesce("above.rooted", F.lit(True)).alias("rooted"),
    )
