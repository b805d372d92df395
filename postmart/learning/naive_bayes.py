"""Multinomial naive Bayes implemented with aggregations and a single join.

The model is a table with one row per feature, so no task holds the whole vocabulary and there are
no hash collisions. Counts are integers and log weights are fixed-point, so sums are independent
of row order and predictions are deterministic.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.relational.joins import lookup_join
from postmart.storage.scratch import materialize_with_metrics

SMOOTHING = 1.0

_FIXED_POINT_SCALE = 1_000_000


def classify_documents(
    features: DataFrame, document_cols: Sequence[str], min_documents: int = 2
) -> DataFrame:
    """Train on labelled documents and return ``prediction`` and ``probability`` for all documents.

    ``features`` has one row per document and distinct ``feature``, with the ``document_cols``, an
    integer ``weight`` and a ``label`` that is null except for training documents. Every document
    also has exactly one sentinel row with a null feature. Features that occur in fewer than
    ``min_documents`` training documents are ignored. If there are no labels, the results are null.
    """
    train_df = features.filter(F.col("label").isNotNull())
    class_sizes = _class_sizes(train_df)
    if not class_sizes:
        return features.filter(F.isnull("feature")).select(
            *document_cols,
            F.lit(None).cast("string").alias("prediction"),
            F.lit(None).cast("double").alias("probability"),
        )

    def log_score(class_index: int, class_size: int) -> Column:
        log_likelihood = F.coalesce(
            F.sum(F.col("weight") * F.col("log_weights")[class_index]), F.lit(0)
        )
        return log_likelihood / _FIXED_POINT_SCALE + math.log(class_size)

    model = _fit(train_df, list(class_sizes), min_documents)
    scores = F.array(
        *[log_score(index, size) for index, size in enumerate(class_sizes.values())]
    )
    max_score = F.array_max("scores")
    prediction = F.element_at(
        F.lit(list(class_sizes)), F.array_position("scores", max_score).cast("int")
    )
    exp_sum = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
    return (
        lookup_join(features, model, ["feature"], "left")
        .groupBy(*document_cols)
        .agg(scores.alias("scores"))
        .select(
            *document_cols,
            prediction.alias("prediction"),
            (1 / exp_sum).alias("probability"),
        )
    )


def _class_sizes(train_df: DataFrame) -> dict[str, int]:
    """Count the training documents per class. Each class becomes a column of the model."""
    document_counts = train_df.filter(F.isnull("feature")).groupBy("label").count()
    return dict(document_counts.orderBy("label").collect())


def _fit(train_df: DataFrame, classes: Sequence[str], min_documents: int) -> DataFrame:
    """Compute each feature's smoothed log probability per class."""
    class_cols = {f"class_{index}": label for index, label in enumerate(classes)}
    weights = [
        F.sum(F.when(F.col("label") == label, F.col("weight")).otherwise(0)).alias(name)
        for name, label in class_cols.items()
    ]
    counts, totals = materialize_with_metrics(
        train_df.filter(F.col("feature").isNotNull())
        .groupBy("feature")
        .agg(F.count("*").alias("documents"), *weights)
        .filter(F.col("documents") >= min_documents),
        **{name: F.sum(F.col(name) + SMOOTHING) for name in class_cols},
    )
    log_weights = [
        (F.log((F.col(name) + SMOOTHING) / totals[name]) * _FIXED_POINT_SCALE).cast(
            "bigint"
        )
        for name in class_cols
    ]
    return counts.select("feature", F.array(*log_weights).alias("log_weights"))
