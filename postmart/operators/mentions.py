"""Build the channel mention graph and compute PageRank over it."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.relational.joins import lookup_join, compute_salt_counts
from postmart.storage.scratch import write_scratch_table

# Matches an @mention and captures the channel name.
MENTION_PATTERN = r"@([A-Za-z0-9_-]+)"

# Fraction of a channel's score that is propagated along its outgoing edges.
DAMPING_FACTOR = 0.85


def compute_mention_pagerank(
    messages: DataFrame, damping: float = DAMPING_FACTOR, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of every channel that posts or is mentioned.

    Scores sum to 1, with an L1 error of at most ``tolerance``. Dangling nodes (channels that
    mention no others) distribute their score evenly across all channels. Message text is
    scanned once. Each iteration joins the scores to the materialized edges and writes a
    scratch table that replaces the previous iteration's.
    """
    edges = write_scratch_table(_build_edges(messages))
    current = write_scratch_table(
        _build_vertices(edges.rows),
        size=F.count("*"),
        silent=F.count_if(F.col("made") == 0),
    )
    num_vertices = max(current.measures["size"], 1)
    scores = current.rows.withColumn("score", F.lit(1 / num_vertices))
    dangling_score = current.measures["silent"] / num_vertices
    out_edges = edges.rows.filter(F.col("target").isNotNull())
    salt_counts = compute_salt_counts(out_edges, ["channel_name"])

    # Each iteration shrinks the error by at least the damping factor, which bounds the loop.
    for _ in range(math.ceil(math.log(tolerance / 2, damping))):
        base_score = (1 - damping + damping * dangling_score) / num_vertices
        previous = current
        current = write_scratch_table(
            _propagate_scores(scores, out_edges, salt_counts, damping, base_score),
            moved=F.sum(F.abs(F.col("score") - F.col("previous"))),
            silent=F.sum(F.when(F.col("made") == 0, F.col("score"))),
        )
        previous.release()
        scores = current.rows
        dangling_score = current.measures["silent"] or 0.0
        if (current.measures["moved"] or 0.0) * damping / (1 - damping) <= tolerance:
            break
    edges.release()
    return scores.select("channel_name", "is_ingested", "mentions_received", "score")


def _build_edges(messages: DataFrame) -> DataFrame:
    """Count mentions per channel and target.

    Every posting channel gets at least one row, with a null target if it mentions no others.
    """
    mentioned_names = F.regexp_extract_all("message_text", F.lit(MENTION_PATTERN), 1)
    return (
        messages.select("channel_name", F.explode_outer(mentioned_names).alias("named"))
        .groupBy(
            "channel_name",
            F.nullif(F.lower("named"), F.col("channel_name")).alias("target"),
        )
        .agg(F.count("*").alias("mentions"))
    )


def _build_vertices(edges: DataFrame) -> DataFrame:
    has_target = F.col("target").isNotNull()
    sources = edges.select(
        "channel_name", F.when(has_target, F.col("mentions")).alias("made")
    )
    targets = edges.filter(has_target).select(
        F.col("target").alias("channel_name"), F.col("mentions").alias("received")
    )
    return (
        sources.unionByName(targets, allowMissingColumns=True)
        .groupBy("channel_name")
        .agg(
            F.bool_or(F.col("received").isNull()).alias("is_ingested"),
            F.coalesce(F.sum("received"), F.lit(0)).alias("mentions_received"),
            F.coalesce(F.sum("made"), F.lit(0)).alias("made"),
        )
    )


def _propagate_scores(
    scores: DataFrame,
    out_edges: DataFrame,
    salt_counts: dict[int, int],
    damping: float,
    base_score: float,
) -> DataFrame:
    """Run one PageRank iteration. Map-side aggregation limits shuffle skew on popular targets."""
    score_per_mention = scores.filter(F.col("made") > 0).select(
        "channel_name", (F.col("score") / F.col("made")).alias("per_mention")
    )
    contributions = lookup_join(
        out_edges, score_per_mention, ["channel_name"], "inner", salt_counts
    ).select(
        F.col("target").alias("channel_name"),
        (F.col("per_mention") * F.col("mentions")).alias("passed"),
    )
    return (
        scores.unionByName(contributions, allowMissingColumns=True)
        .groupBy("channel_name")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("is_ingested", "mentions_received", "made")
            ],
            F.max("score").alias("previous"),
            (base_score + damping * F.coalesce(F.sum("passed"), F.lit(0.0))).alias(
                "score"
            ),
        )
    )
