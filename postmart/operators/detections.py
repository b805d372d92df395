"""Object detection: score and categorise images, and build rows for the detections table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart import schemas
from postmart.functions.numbers import is_finite, percentage, round_binary
from postmart.functions.times import timestamp_literal
from postmart.operators.classes import (
    IMAGE_CATEGORIES,
    NO_DETECTION,
    PERSON,
    PRODUCT_CLASSES,
)
from postmart.operators.detectors import Detector
from postmart.relational.grouping import first_per_key
from postmart.relational.joins import lookup_join, prefilter_by_keys
from postmart.relational.sizes import repartition_if_small
from postmart.sources.detection_csv import CSV_COLUMNS
from postmart.sources.images import parse_image_path

# Boxes below this confidence threshold are dropped.
MIN_CONFIDENCE = 0.25

DETECTION_KEY = ("image_path", "detected_class")


def score_images(inventory: DataFrame, detector: Detector) -> DataFrame:
    """Run the detector over an image inventory, setting status to scored, failed or bad_name.

    Ignored files are dropped, and only files with a valid name are scored. Inference is
    expensive and reruns on every action, so materialize the result before reusing it.
    """
    images = inventory.filter(F.col("status") != "ignored").select(
        "file_path",
        "image_path",
        "channel_name",
        "message_id",
        "status",
        F.lit(detector.name).alias("model_name"),
        F.when(F.col("status") == "ok", F.col("content")).alias("content"),
    )
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("boxes").isNull(), "failed")
        .otherwise("scored")
    )
    return (
        repartition_if_small(images, "file_path")
        .mapInArrow(detector.score_batches, schemas.IMAGE_SCORES)
        .withColumn("status", status)
    )


def normalize_external_scores(results: DataFrame) -> DataFrame:
    """Add the key and status columns of ``score_images`` to external detector results."""
    status = (
        F.when(F.col("error_text").isNotNull(), "failed")
        .when(F.col("message_id").isNull(), "bad_name")
        .otherwise("scored")
    )
    return results.withColumns(parse_image_path("image_path")).withColumn(
        "status", status
    )


def classify_detections(
    scores: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add each image's valid boxes (``kept``), their ``classes`` and its ``image_category``.

    A box is valid if it has a class and a finite confidence of at least ``min_confidence``.
    All boxes of an image are in one row, so no shuffle is needed.
    """

    def is_valid_box(box: Column) -> Column:
        confidence = box["confidence"]
        return (
            box["class_name"].isNotNull()
            & (confidence >= min_confidence)
            & is_finite(confidence)
        )

    indexed_boxes = F.transform(
        F.coalesce("boxes", F.array()),
        lambda box, index: box.withField("position", index + 1),
    )
    has_person = F.col("has_person")
    has_product = F.col("has_product")
    promotional, product_display, lifestyle, other = IMAGE_CATEGORIES
    category = (
        F.when(has_person & has_product, promotional)
        .when(has_product, product_display)
        .when(has_person, lifestyle)
        .otherwise(other)
    )
    return (
        scores.withColumn("kept", F.filter(indexed_boxes, is_valid_box))
        .withColumn("classes", F.sort_array(F.array_distinct("kept.class_name")))
        .withColumns(
            {
                "box_count": F.size("kept"),
                "has_person": F.array_contains("classes", PERSON),
                "has_product": F.arrays_overlap(
                    "classes", F.lit(list(PRODUCT_CLASSES))
                ),
            }
        )
        .withColumn("image_category", category)
    )


def explode_detections(
    scores: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    one_per_class: bool = False,
) -> DataFrame:
    """Explode each scored image into one row per valid box, or a placeholder if it has none.

    With ``one_per_class``, keep only the first box of each class, as the detections table does.
    """
    boxes = F.col("kept")
    if one_per_class:
        labels = F.col("kept.class_name")
        boxes = F.transform(
            "classes",
            lambda label: F.element_at(
                "kept", F.array_position(labels, label).cast("int")
            ),
        )
    return (
        classify_detections(scores.filter(F.col("status") == "scored"), min_confidence)
        .select(*scores.drop("boxes").columns, "image_category", F.inline_outer(boxes))
        .withColumns(
            {
                "box_position": F.coalesce("position", F.lit(0)),
                "detected_class": F.coalesce("class_name", F.lit(NO_DETECTION)),
                "confidence": _round_confidence(F.col("confidence")),
            }
        )
        .drop("position", "class_name")
    )


def summarise_images(
    scores: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return each image file's status and, if scored, its box count, top confidence and category."""
    is_scored = F.col("status") == "scored"
    return classify_detections(scores, min_confidence).select(
        "file_path",
        "status",
        F.when(is_scored, F.col("box_count")).alias("box_count"),
        F.when(is_scored, _round_confidence(F.array_max("kept.confidence"))).alias(
            "top_confidence"
        ),
        F.when(is_scored, F.col("image_category")).alias("image_category"),
    )


def summarise_categories(
    scores: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Summarise a detector run as one row per category, with processed and skipped image totals."""
    is_scored = F.col("status") == "scored"

    def aggregate_category(category: str) -> Column:
        in_category = is_scored & (F.col("image_category") == category)
        row_count = F.sum(F.when(in_category, F.greatest("box_count", F.lit(1))))
        return F.struct(
            F.lit(category).alias("image_category"),
            F.count_if(in_category).alias("image_count"),
            F.coalesce(row_count, F.lit(0)).alias("detection_rows"),
        )

    run_totals = classify_detections(scores, min_confidence).agg(
        F.array(*map(aggregate_category, IMAGE_CATEGORIES)).alias("categories"),
        F.count_if(is_scored).alias("images_processed"),
        F.count_if(~is_scored).alias("images_skipped"),
    )
    return run_totals.select(
        F.inline("categories"), "images_processed", "images_skipped"
    ).select(
        "image_category",
        "image_count",
        "detection_rows",
        percentage(F.col("image_count"), F.col("images_processed")).alias("share_pct"),
        "images_processed",
        "images_skipped",
    )


def to_raw_detections(detections: DataFrame, as_of: datetime) -> DataFrame:
    """Project detections to the raw table schema, using ``as_of`` as the load timestamp."""
    null_id = F.lit(None).cast("bigint")
    return detections.select(
        null_id.alias("row_id"),
        *CSV_COLUMNS,
        timestamp_literal(as_of).alias("detected_at"),
        null_id.alias("first_result_id"),
        null_id.alias("last_result_id"),
    )


def filter_loadable_rows(
    parsed_lines: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return the data rows of CSV files that contain no invalid lines."""
    rejected_files = validation_results.filter(~F.col("loadable")).select("file_name")
    valid_lines = parsed_lines.filter(F.col("verdict") == "ok")
    return lookup_join(valid_lines, rejected_files, ["file_name"], "left_anti")


def deduplicate_csv_detections(lines: DataFrame) -> DataFrame:
    """Keep the first CSV row by ``line_id`` per image and class, regardless of confidence."""
    return first_per_key(
        lines.select("line_id", *CSV_COLUMNS), DETECTION_KEY, ["line_id"]
    )


def compute_detection_upserts(
    existing: DataFrame, scores: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the detection rows to update or insert for a batch of new scores.

    For each image and class, confidence and category come from the highest ``result_id``.
    Channel, message and model come from the lowest one if the row was inserted from detector
    results, and are otherwise unchanged. Both ids are stored with the row, so arrival order
    and batching do not matter. Scores with a null ``result_id`` are treated as the latest.
    """
    key_columns = list(DETECTION_KEY)
    detections = explode_detections(scores, one_per_class=True)
    incoming = detections.groupBy(*key_columns).agg(
        F.min(F.struct("result_id", "channel_name", "message_id", "model_name")).alias(
            "first"
        ),
        F.max(F.struct("result_id", "confidence", "image_category")).alias("last"),
    )
    is_new = F.col("row_id").isNull()
    is_earlier = is_new | (F.col("first.result_id") < F.col("first_result_id"))
    is_later = F.coalesce(
        F.col("last.result_id") > F.col("last_result_id"), F.lit(True)
    )

    def update_if(condition: Column, value: Column, name: str) -> Column:
        return F.when(condition, value).otherwise(F.col(name)).alias(name)

    return (
        incoming.join(
            prefilter_by_keys(existing, scores, ["image_path"]), key_columns, "left"
        )
        .filter(is_earlier | is_later)
        .select(
            "row_id",
            *key_columns,
            update_if(is_earlier, F.col("first.channel_name"), "channel_name"),
            update_if(is_earlier, F.col("first.message_id"), "message_id"),
            update_if(is_earlier, F.col("first.model_name"), "model_name"),
            update_if(is_earlier, F.col("first.result_id"), "first_result_id"),
            update_if(is_later, F.col("last.confidence"), "confidence"),
            update_if(is_later, F.col("last.image_category"), "image_category"),
            update_if(is_later, timestamp_literal(as_of), "detected_at"),
            F.greatest("last.result_id", "last_result_id").alias("last_result_id"),
        )
    )


def detection_change_type() -> Column:
    """Return how detector results affected a stored detection: inserted, updated or kept."""
    return (
        F.when(F.col("first_result_id").isNotNull(), "inserted")
        .when(F.col("last_result_id").isNotNull(), "updated")
        .otherwise("kept")
    )


def _round_confidence(confidence: Column) -> Column:
    return F.coalesce(round_binary(confidence, 4), F.lit(0.0))
