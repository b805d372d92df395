"""Category prediction for unscored photos, based on caption and channel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.functions.text import terms
from postmart.learning.naive_bayes import classify_documents
from postmart.operators.classes import IMAGE_CATEGORIES
from postmart.operators.loading import MESSAGE_KEY
from postmart.relational.grouping import first_per_key, last_per_key
from postmart.storage.scratch import materialize

# A scored message is held out for testing if its id is divisible by this.
_TEST_EVERY = 5

# Minimum training messages per term. Captions are short, so rarer terms are unreliable.
_MIN_MESSAGES = 5


def predict_image_categories(staged: DataFrame, detections: DataFrame) -> DataFrame:
    """Predict a category for every photo message, including the known category if it was scored.

    Expects cleaned detections and trains only on the categories of messages in the train split.
    ``split`` is train, test or unscored. Messages are deduplicated, keeping the longest caption.
    """
    key_cols = list(MESSAGE_KEY)
    order_cols = ["message_length", "message_text", "channel_type"]
    photos = last_per_key(
        staged.filter("has_image").select(*key_cols, *order_cols), key_cols, order_cols
    )
    labelled = detections.filter(
        F.col("image_category").isin(*IMAGE_CATEGORIES)
    ).select(*key_cols, "row_id", F.col("image_category").alias("known_category"))
    split = (
        F.when(F.isnull("known_category"), "unscored")
        .when(F.col("message_id") % _TEST_EVERY == 0, "test")
        .otherwise("train")
    )
    context_features = F.array(
        F.concat(F.lit("channel:"), "channel_name"),
        F.concat(F.lit("type:"), "channel_type"),
        F.lit(None),
    )
    messages = materialize(
        photos.join(
            first_per_key(labelled, key_cols, ["row_id"]), key_cols, "left"
        ).select(
            *key_cols,
            "known_category",
            split.alias("split"),
            F.when(split == "train", F.col("known_category")).alias("label"),
            F.array_union(terms("message_text"), context_features).alias("features"),
        )
    )
    features = messages.withColumns(
        {"feature": F.explode("features"), "weight": F.lit(1)}
    )
    return (
        classify_documents(
            features, [*key_cols, "known_category", "split"], _MIN_MESSAGES
        )
        .withColumnRenamed("prediction", "predicted_category")
        .drop("probability")
    )
