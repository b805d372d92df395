"""View count prediction, used to identify posts that overperform or underperform."""

import math
from datetime import datetime

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.functions.text import terms
from postmart.functions.times import timestamp_literal, to_utc_timestamp_ntz
from postmart.operators.dimensions import is_weekend
from postmart.relational.joins import lookup_join
from postmart.relational.sizes import repartition_if_small
from postmart.storage.scratch import materialize, materialize_with_metrics

# Terms are hashed into few enough features for the regression to be solved in one pass.
_TERM_FEATURES = 256

# L2 penalty as a pseudo-count: coefficients shrink towards 0 as if this many extra posts showed no
# effect. This regularises rare terms but barely affects common features such as age or images.
_RIDGE_POSTS = 50

# Each channel's offset shrinks towards 0 as if it had this many extra posts with zero residual.
_PRIOR_POSTS = 1


def predict_views(messages: DataFrame, train_before: datetime) -> DataFrame:
    """Train on messages before ``train_before`` and predict views for those at or after it.

    A ridge regression models log views from timing, text and image features. Each channel gets an
    offset estimated from its training residuals; unseen channels get no offset. Messages with
    null views are excluded from both training and prediction.
    """
    is_train = F.col("message_date") < timestamp_literal(train_before)
    output_cols = ("row_id", "channel_name", "message_id", "view_count")
    labelled_df = repartition_if_small(
        messages.filter(F.col("views").isNotNull()), "row_id"
    )
    test_df = labelled_df.filter(~is_train)
    train_df, metrics = materialize_with_metrics(
        _with_features(labelled_df.filter(is_train)).select(
            "channel_name", "features", F.log1p("view_count").alias("label")
        ),
        posts=F.count("*"),
        least=F.min("label"),
        most=F.max("label"),
    )
    if metrics["least"] == metrics["most"]:
        return test_df.select(
            *output_cols,
            F.lit(math.expm1(metrics["most"] or 0)).alias("predicted_views")
        )

    reg_param = _RIDGE_POSTS / metrics["posts"]
    model = LinearRegression(
        solver="normal", regParam=reg_param, standardization=False
    ).fit(train_df)
    residual = F.col("label") - F.col("prediction")
    offsets = materialize(
        model.transform(train_df)
        .groupBy("channel_name")
        .agg((F.sum(residual) / (F.count("*") + _PRIOR_POSTS)).alias("offset"))
    )
    log_views = F.col("prediction") + F.coalesce("offset", F.lit(0.0))
    clipped = F.greatest(log_views, F.lit(0.0))
    predictions = lookup_join(
        model.transform(_with_features(test_df)), offsets, ["channel_name"], "left"
    )
    return predictions.select(
        *output_cols, F.round(F.expm1(clipped), 1).alias("predicted_views")
    )


def _with_features(messages: DataFrame) -> DataFrame:
    # View counts are fixed at the first scrape, so the post's age at that time matters most.
    age_hours = (F.unix_seconds("scraped_at") - F.unix_seconds("message_date")) / 3600
    log_age = F.log1p(F.greatest(age_hours, F.lit(0)))
    hour_angle = F.hour(to_utc_timestamp_ntz("message_date")) * (math.tau / 24)
    numeric_features = {
        "age": log_age,
        "age_squared": log_age * log_age,
        "age_unknown": F.isnull("scraped_at"),
        "hour_sine": F.sin(hour_angle),
        "hour_cosine": F.cos(hour_angle),
        "on_weekend": is_weekend("message_date_day"),
        "shows_image": F.col("has_image"),
        "is_reply": F.isnotnull("reply_to_msg_id"),
        "text_size": F.log1p("message_length"),
    }
    features_df = messages.withColumns(
        {
            "terms": terms("message_text"),
            **{k: v.cast("double") for k, v in numeric_features.items()},
        }
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="words", numFeatures=_TERM_FEATURES, binary=True
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "words"], outputCol="features"
    )
    return assembler.transform(hashing_tf.transform(features_df))
