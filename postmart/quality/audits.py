"""Audits that list invalid rows and reconcile the lake, the raw tables and the image folder."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.functions.text import clean_label
from postmart.operators.classes import IMAGE_CATEGORIES, NO_DETECTION
from postmart.operators.loading import MESSAGE_KEY
from postmart.operators.staging import clean_detection_labels, has_valid_confidence
from postmart.quality.checks import Check, get_failing_values
from postmart.relational.grouping import first_per_key
from postmart.relational.joins import lookup_join

_FACT_KEYS = {"fct_messages": "message_key", "fct_image_detections": "detection_key"}
_DIMENSION_BY_KEY = {"channel_key": "dim_channels", "date_key": "dim_dates"}

# The smallest confidence that exceeds 1 when rounded to four decimal places.
_CONFIDENCE_UPPER_BOUND = 1.00005


def find_duplicate_keys(
    checks: Sequence[Check], models: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the key values that fail the uniqueness tests in ``checks``, with their row counts."""
    uniqueness_checks = [check for check in checks if check.kind == "repeats"]
    return get_failing_values(uniqueness_checks, models).select(
        F.col("table_name").alias("model_name"),
        "column_name",
        F.array_join("value", ", ").alias("key_value"),
        "row_count",
    )


def find_broken_references(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the keys of fact rows whose channel or date foreign key is null or unmatched."""

    def check_foreign_keys(model: str) -> DataFrame:
        df = models[model].select(
            F.col(_FACT_KEYS[model]).alias("row_key"), *_DIMENSION_BY_KEY
        )
        problems = []
        for column, dimension in _DIMENSION_BY_KEY.items():
            found_col = f"{column}_found"
            dim_keys = (
                models[dimension]
                .select(column)
                .distinct()
                .withColumn(found_col, F.lit(True))
            )
            df = lookup_join(df, dim_keys, [column], "left")
            problem = F.when(F.isnull(column), "null_key").when(
                F.isnull(found_col), "missing_key"
            )
            problems += [F.lit(column), problem]
        return df.select(
            F.lit(model).alias("model_name"),
            "row_key",
            F.stack(F.lit(len(_DIMENSION_BY_KEY)), *problems).alias(
                "column_name", "problem"
            ),
        )

    return (
        reduce(DataFrame.unionByName, map(check_foreign_keys, _FACT_KEYS))
        .filter(F.col("problem").isNotNull())
        .groupBy("model_name", "column_name", "row_key", "problem")
        .agg(F.count("*").alias("row_count"))
    )


def find_invalid_detections(detections: DataFrame) -> DataFrame:
    """Return detections with an invalid confidence or unknown category, one row per problem."""
    has_box = F.col("detected_class") != NO_DETECTION
    violations = {
        "unusable_confidence": ~has_valid_confidence(),
        "confidence_above_one": has_valid_confidence()
        & (F.col("confidence") >= _CONFIDENCE_UPPER_BOUND)
        & has_box,
        "unknown_category": ~F.col("image_category").isin(*IMAGE_CATEGORIES),
    }
    problems = F.array(
        *[F.when(condition, F.lit(name)) for name, condition in violations.items()]
    )
    return (
        clean_detection_labels(detections)
        .select(
            "row_id",
            F.explode(problems).alias("problem"),
            "image_path",
            "detected_class",
            "confidence",
            "image_category",
        )
        .filter(F.col("problem").isNotNull())
    )


def reconcile_lake(lake_records: DataFrame, raw_messages: DataFrame) -> DataFrame:
    """Count the message keys per channel that are lake-only, raw-only, mismatched or identical.

    Compares the first lake record with the first raw row for each key. Message text is hashed
    with SHA-256 to avoid shuffling the full text.
    """
    key = list(MESSAGE_KEY)
    text_hash = F.unhex(F.sha2(F.coalesce("message_text", F.lit("")), 256))

    def prepare_join_side(df: DataFrame, order_col: str, alias: str) -> DataFrame:
        payload = F.struct(
            F.struct("message_date", text_hash.alias("text")).alias("content"),
            F.struct("views", "forwards").alias("counters"),
        )
        keyed_df = df.filter(
            F.col("channel_name").isNotNull() & F.col("message_id").isNotNull()
        )
        return first_per_key(
            keyed_df.select(*key, order_col, payload.alias(alias)), key, [order_col]
        )

    outcomes = {
        "lake_only": F.isnull("raw"),
        "raw_only": F.isnull("lake"),
        "content_differs": F.col("lake.content") != F.col("raw.content"),
        "counters_differ": F.col("lake.counters") != F.col("raw.counters"),
        "identical": F.lit(True),
    }
    outcome = F.coalesce(
        *[F.when(condition, F.lit(name)) for name, condition in outcomes.items()]
    )
    return (
        prepare_join_side(lake_records, "load_order", "lake")
        .join(prepare_join_side(raw_messages, "row_id", "raw"), key, "full")
        .groupBy("channel_name")
        .agg(*[F.count_if(outcome == name).alias(name) for name in outcomes])
    )


def image_coverage(
    messages: DataFrame, inventory: DataFrame, detections: DataFrame
) -> DataFrame:
    """Count photo messages missing a file or detection, and orphans of either, per channel."""

    def select_keys(df: DataFrame, source: str) -> DataFrame:
        channel = clean_label("channel_name").alias("channel_name")
        return df.select(channel, "message_id", F.lit(source).alias("source"))

    def exists_in(source: str) -> Column:
        return F.bool_or(F.col("source") == source).alias(source)

    has_photo = F.col("photo")
    has_file = F.col("file")
    is_scored = F.col("scored")
    return (
        select_keys(messages.filter("has_image"), "photo")
        .union(select_keys(inventory.filter(F.col("status") == "ok"), "file"))
        .union(select_keys(detections, "scored"))
        .groupBy(*MESSAGE_KEY)
        .agg(exists_in("photo"), exists_in("file"), exists_in("scored"))
        .groupBy("channel_name")
        .agg(
            F.count_if(has_photo).alias("photo_messages"),
            F.count_if(has_photo & ~has_file).alias("missing_file"),
            F.count_if(has_photo & has_file & ~is_scored).alias("unscored"),
            F.count_if(has_photo & has_file & is_scored).alias("complete"),
            F.count_if(has_file & ~has_photo).alias("orphan_files"),
            F.count_if(is_scored & ~has_photo).alias("orphan_scored"),
        )
    )
