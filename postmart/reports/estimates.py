"""Approximate reports built on fixed-size sketches with small, known error bounds."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.errors import InvalidParameter
from postmart.functions.times import utc_day
from postmart.reports.terms import occurrences

# A HyperLogLog sketch with 2**k registers has a standard error of 1.04 / sqrt(2**k):
# 1.6% for the many term sketches, and 0.6% for the few image sketches.
TERM_SKETCH_BITS = 12
IMAGE_SKETCH_BITS = 15

# A quantile's rank error is at most the group's row count divided by this value.
QUANTILE_ACCURACY = 1_000

# Per-task frequent-item sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 1_024

ALL_LABEL = "(all)"


def find_frequent_terms(messages: DataFrame, support: float = 0.001) -> DataFrame:
    """Return all terms with a relative frequency of at least ``support``, and none below half that.

    Each task builds a Misra-Gries sketch whose error is less than a quarter of the support.
    Only the sketches are shuffled, regardless of vocabulary size.
    """
    if not 0.0001 <= support <= 1:
        raise InvalidParameter(f"support must be 0.0001 to 1, not {support}")
    num_counters = math.ceil(12 / support)
    num_candidates = math.ceil(2 / support)
    # Group by a constant so that empty input yields no rows; a global merge would fail on it.
    merged = (
        occurrences(messages)
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {num_counters})").alias("sketch"),
            F.count("*").alias("mentions"),
        )
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("mentions").alias("total_mentions"),
        )
    )
    top_terms = F.expr(f"approx_top_k_estimate(sketch, {num_candidates})")
    return merged.select(
        F.inline(top_terms).alias("term", "est_mentions"), "total_mentions"
    ).filter(F.col("est_mentions") >= F.col("total_mentions") * (0.75 * support))


def estimate_term_reach(messages: DataFrame) -> DataFrame:
    """Return each term's exact occurrence count and estimated distinct channels and messages."""

    def estimate_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, TERM_SKETCH_BITS))

    return (
        occurrences(
            messages,
            F.xxhash64("channel_name").alias("channel"),
            F.xxhash64("channel_name", "message_id").alias("message"),
        )
        .groupBy("term")
        .agg(
            F.count("*").alias("mention_count"),
            estimate_distinct("channel").alias("est_channels"),
            estimate_distinct("message").alias("est_messages"),
        )
    )


def estimate_view_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 views per channel, for messages with and without an image."""
    quantiles = {"views_p50": 0.5, "views_p90": 0.9, "views_p99": 0.99}
    estimates = F.percentile_approx(
        "view_count", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return messages.groupBy("channel_name", "has_image").agg(
        F.count("*").alias("message_count"),
        F.min("view_count").alias("min_views"),
        F.max("view_count").alias("max_views"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )


def image_sketches(detections: DataFrame) -> DataFrame:
    """Count cleaned detections and build an HLL sketch of their images, per category and month."""
    month = F.coalesce(
        F.date_format(utc_day("detected_at"), "yyyy-MM"), F.lit("unknown")
    )
    # Hash the paths first, because the sketch ignores empty strings.
    return detections.groupBy("image_category", month.alias("period_label")).agg(
        F.count("*").alias("detection_rows"),
        F.hll_sketch_agg(F.xxhash64("image_path"), IMAGE_SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_images(
    sketches: DataFrame, month_range: tuple[str, str] | None = None
) -> DataFrame:
    """Estimate distinct images from sketches per category and month, with subtotals and a total.

    ``month_range`` limits the result to an inclusive range such as ``("2025-01", "2025-06")``.
    """
    if month_range:
        sketches = sketches.filter(F.col("period_label").between(*month_range))
    return (
        sketches.cube("image_category", "period_label")
        .agg(
            F.sum("detection_rows").alias("detection_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_images"),
        )
        .fillna(ALL_LABEL, ["image_category", "period_label"])
    )
