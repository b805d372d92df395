"""Image reports: usage by channel, detected content and post engagement."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmart.functions.numbers import percentage, rounded_mean, rounded_ratio
from postmart.functions.text import clean_label
from postmart.operators.classes import IMAGE_CATEGORIES, NO_DETECTION
from postmart.operators.detections import classify_detections
from postmart.operators.loading import MESSAGE_KEY
from postmart.relational.grouping import first_per_key, last_per_key
from postmart.relational.joins import lookup_join
from postmart.storage.scratch import materialize

# Confidence scores have four decimal places, so scaling by this factor yields integers.
_CONFIDENCE_SCALE = 10_000


def visual_content(
    facts: DataFrame, channels: DataFrame, detection_facts: DataFrame
) -> DataFrame:
    """Return each channel's image rate, detections by category and view lift, most posts first.

    Each message is weighted by its detection count, with a minimum weight of one. Detections are
    pre-aggregated per message to compute the weights without join fan-out.
    See ``compute_engagement_by_content`` for the unweighted version.
    """
    join_keys = ["channel_key", "message_id"]
    count_columns = {f"{category}_count": category for category in IMAGE_CATEGORIES}
    detection_counts = (
        detection_facts.filter("has_detection")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("detections"),
            *[
                F.count_if(F.col("image_category") == c).alias(name)
                for name, c in count_columns.items()
            ],
        )
    )

    def weighted_avg_views(condition: Column) -> Column:
        weight = F.when(condition, F.coalesce("detections", F.lit(1)))
        return rounded_ratio(F.sum(weight * F.col("view_count")), F.sum(weight), 1)

    per_channel = (
        lookup_join(facts, detection_counts, join_keys, "left")
        .groupBy("channel_key")
        .agg(
            *[F.sum(name).alias(name) for name in count_columns],
            weighted_avg_views(F.col("has_image")).alias("with_image"),
            weighted_avg_views(~F.col("has_image")).alias("without_image"),
        )
    )

    image_views = F.coalesce("with_image", F.lit(0))
    no_image_views = F.coalesce("without_image", F.lit(0))
    total_images = F.col("total_images")
    total_posts = F.col("total_posts")
    overall = channels.agg(
        F.struct(
            F.sum(total_images).alias("total_images_analyzed"),
            percentage(F.sum(total_images), F.sum(total_posts)).alias(
                "overall_image_rate_pct"
            ),
        )
    ).scalar()
    return (
        channels.join(per_channel, "channel_key", "left")
        .withColumn("overall", overall)
        .select(
            "channel_name",
            "channel_type",
            total_posts.alias("total_messages"),
            total_images,
            percentage(total_images, total_posts).alias("image_rate_pct"),
            *[F.coalesce(name, F.lit(0)).alias(name) for name in count_columns],
            image_views.cast("double").alias("avg_views_with_image"),
            no_image_views.cast("double").alias("avg_views_without_image"),
            percentage((image_views - no_image_views) * 10, no_image_views * 10).alias(
                "image_views_lift_pct"
            ),
            "overall.*",
        )
        .orderBy(F.desc("total_messages"), "channel_name", "channel_type")
    )


def summarise_detections(detection_facts: DataFrame) -> DataFrame:
    """Return image count, share, mean confidence and mean views per category, most images first."""
    scaled_confidence = F.rint(F.col("confidence_score") * _CONFIDENCE_SCALE)
    per_image = detection_facts.groupBy("image_category", "image_path").agg(
        F.count("*").alias("rows"),
        F.sum(scaled_confidence).alias("steps"),
        F.count("view_count").alias("viewed_rows"),
        F.sum("view_count").alias("views"),
        F.min("model_name").alias("model_name"),
    )
    # Integer-valued doubles sum exactly. Only far out-of-range confidences overflow the decimal.
    scaled_sum = F.sum("steps")
    denominator = F.sum("rows") * _CONFIDENCE_SCALE
    exact_avg_confidence = rounded_ratio(
        scaled_sum.try_cast("bigint"), denominator, 3
    ).cast("double")
    avg_views = rounded_mean(F.sum("views"), F.sum("viewed_rows"))
    per_category = materialize(
        per_image.groupBy("image_category").agg(
            F.count("*").alias("image_count"),
            F.coalesce(avg_views, F.lit(0.0)).alias("avg_views"),
            F.coalesce(exact_avg_confidence, scaled_sum / denominator).alias(
                "avg_confidence"
            ),
            F.min("model_name").alias("model_name"),
        )
    )
    total_images = per_category.agg(F.sum("image_count")).scalar()
    return per_category.select(
        "image_category",
        "image_count",
        percentage(F.col("image_count"), total_images).alias("percentage"),
        "avg_views",
        "avg_confidence",
        total_images.alias("total_images_processed"),
        per_category.agg(F.min("model_name")).scalar().alias("model_used"),
    ).orderBy(F.desc("image_count"), "image_category")


def compute_engagement_by_content(
    messages: DataFrame, detections: DataFrame
) -> DataFrame:
    """Compute mean engagement per channel and content kind, counting each message once.

    The kind is no_image, unscored, or the category of the message's first cleaned detection.
    Only messages with an image are joined to detections.
    """
    join_keys = list(MESSAGE_KEY)
    first_detections = first_per_key(
        detections.select(*join_keys, "row_id", "image_category"), join_keys, ["row_id"]
    )
    posts = messages.select(*join_keys, "has_image", "view_count", "forward_count")
    image_posts = (
        lookup_join(posts.filter("has_image"), first_detections, join_keys, "left")
        .withColumn("content_kind", F.coalesce("image_category", F.lit("unscored")))
        .drop("row_id", "image_category")
    )
    no_image_posts = posts.filter(~F.col("has_image")).withColumn(
        "content_kind", F.lit("no_image")
    )
    no_image_views = F.max(
        F.when(F.col("content_kind") == "no_image", F.col("avg_views"))
    )
    return (
        image_posts.unionByName(no_image_posts)
        .groupBy("channel_name", "content_kind")
        .agg(
            F.count("*").alias("message_count"),
            F.avg("view_count").alias("avg_views"),
            F.avg("forward_count").alias("avg_forwards"),
        )
        .withColumn(
            "views_ratio",
            F.try_divide(
                "avg_views", no_image_views.over(Window.partitionBy("channel_name"))
            ),
        )
    )


def compute_engagement_by_object(
    staged_messages: DataFrame, detections: DataFrame
) -> DataFrame:
    """Compute image, channel and message counts and engagement per channel type and object class.

    Expects cleaned detections. Duplicate messages are pre-aggregated to avoid join fan-out.
    Two grouping sets then produce the image-level and message-level aggregates in one pass.
    """
    posts = staged_messages.groupBy(*MESSAGE_KEY, "channel_type").agg(
        F.count("*").alias("copies"),
        F.sum("view_count").alias("views"),
        F.sum("forward_count").alias("forwards"),
    )
    detected_objects = detections.filter(F.col("detected_class") != NO_DETECTION)
    group_keys = ["channel_type", "detected_class"]
    aggregates = (
        lookup_join(detected_objects, posts, MESSAGE_KEY, "inner")
        .groupingSets(
            [[*group_keys, "image_path"], [*group_keys, *MESSAGE_KEY]],
            *group_keys,
            "image_path",
            *MESSAGE_KEY,
        )
        .agg(
            F.sum(F.col("confidence") * F.col("copies")).alias("confidence"),
            F.sum("copies").alias("pairs"),
            *[F.max(name).alias(name) for name in ("copies", "views", "forwards")],
        )
    )

    def sum_over_messages(column_name: str) -> Column:
        return F.sum(F.when(F.col("message_id").isNotNull(), F.col(column_name)))

    return aggregates.groupBy(*group_keys).agg(
        F.count("image_path").alias("image_count"),
        F.count_distinct("channel_name").alias("channel_count"),
        sum_over_messages("copies").alias("message_count"),
        (sum_over_messages("confidence") / sum_over_messages("pairs")).alias(
            "avg_confidence"
        ),
        (sum_over_messages("views") / sum_over_messages("copies")).alias("avg_views"),
        (sum_over_messages("forwards") / sum_over_messages("copies")).alias(
            "avg_forwards"
        ),
    )


def compute_category_drift(
    stored_detections: DataFrame, results: DataFrame
) -> DataFrame:
    """Count images by their stored category and their category in the latest detector results."""
    old_categories = stored_detections.select(
        "image_path",
        "row_id",
        F.col("model_name").alias("old_model"),
        clean_label("image_category").alias("old_category"),
    )
    new_categories = classify_detections(
        results.filter(F.col("error_text").isNull())
    ).select(
        "image_path",
        "result_id",
        F.col("model_name").alias("new_model"),
        F.col("image_category").alias("new_category"),
    )
    group_keys = ["old_model", "new_model", "old_category"]
    group_total = F.sum("image_count").over(Window.partitionBy(*group_keys))
    return (
        first_per_key(old_categories, ["image_path"], ["row_id"])
        .join(last_per_key(new_categories, ["image_path"], ["result_id"]), "image_path")
        .groupBy(*group_keys, "new_category")
        .agg(F.count("*").alias("image_count"))
        .withColumn("share", F.col("image_count") / group_total)
    )
