"""Channel type classification, trained on message text from channels with a known type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.functions.text import terms
from postmart.learning.naive_bayes import classify_documents
from postmart.relational.joins import lookup_join
from postmart.storage.scratch import materialize

# A labelled channel is held out for testing if the MD5 of its name starts with one of these digits.
_TEST_DIGITS = ("0", "1", "2", "3")


def predict_channel_types(messages: DataFrame, channel_types: DataFrame) -> DataFrame:
    """Predict a type and its probability for every channel with at least one text message.

    ``split`` is train, test or unlisted, and the model is fitted only on the train split. Each
    channel is treated as one document with log-scaled term frequencies, so that large channels
    and phrases repeated in every post do not dominate.
    """
    terms_with_sentinel = F.array_append(
        terms("message_text"), F.lit(None).cast("string")
    )
    term_counts = (
        messages.filter("has_text")
        .select("channel_name", F.explode(terms_with_sentinel).alias("feature"))
        .groupBy("channel_name", "feature")
        .count()
    )
    known_types = channel_types.select(
        "channel_name", F.col("channel_type").alias("listed_type")
    )
    split = (
        F.when(F.isnull("listed_type"), "unlisted")
        .when(F.substring(F.md5("channel_name"), 1, 1).isin(*_TEST_DIGITS), "test")
        .otherwise("train")
    )
    features = materialize(
        lookup_join(term_counts, known_types, ["channel_name"], "left").withColumns(
            {
                "split": split,
                "label": F.when(split == "train", F.col("listed_type")),
                "weight": F.floor(F.log2("count")) + 1,
            }
        )
    )
    channels = features.filter(F.isnull("feature")).select(
        "channel_name", F.col("count").alias("text_messages"), "listed_type", "split"
    )
    predictions = classify_documents(features, ["channel_name"])
    return channels.join(predictions, "channel_name").withColumnRenamed(
        "prediction", "predicted_type"
    )
