"""Queries over image files, detector results and stored detections."""

from pyspark.sql import DataFrame, SparkSession

from postmart.operators import detections as operators
from postmart.queries.snapshot import AS_OF, Snapshot
from postmart.sources.detection_csv import CSV_COLUMNS
from postmart.sources.images import build_image_inventory
from postmart.storage.table import new_label


def image_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the image folder, with its keys and whether it can be scored."""
    return build_image_inventory(Snapshot(spark, data_dir)["image_files"]).select(
        "file_path",
        "image_path",
        "channel_name",
        "message_id",
        "status",
        "is_jpg",
        "size_bytes",
    )


def classify_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category of each image that the external detector processed without error."""
    results_df = Snapshot(spark, data_dir)["detector_results"].filter(
        "error_text is null"
    )
    return operators.classify_detections(results_df).select(
        "result_id",
        "image_path",
        "box_count",
        "classes",
        "has_person",
        "has_product",
        "image_category",
    )


def image_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed and skipped images in the detector results, with each category's share."""
    results_df = Snapshot(spark, data_dir)["detector_results"]
    return operators.summarise_categories(
        operators.normalize_external_scores(results_df)
    )
