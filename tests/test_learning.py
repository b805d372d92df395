"""Tests for naive Bayes classification and view count prediction on held-out rows."""

import math
import random
import statistics

import pytest
from postmart.learning.naive_bayes import classify_documents
from postmart.learning.views import predict_views
from postmart.queries.snapshot import Snapshot
from tests.odd_rows import make_detection_row, message, numbered
from tests.support import parse_utc, data_dir, make_df, rows_of, write_snapshot


@pytest.fixture(scope="module")
def sample(spark):
    return Snapshot(spark, data_dir("sf0.01"))


def test_rare_feature_affects_prediction_with_large_training_set(spark):
    label = "CASE WHEN id = 0 THEN NULL WHEN id < 4 OR id % 3 = 0 THEN 'b' ELSE 'a' END AS label"
    feature = "explode(array(NULL, if(id < 4, 'small channel', 'common'))) AS feature"
    features = spark.range(20_000).selectExpr("id", label, feature, "1 AS weight")
    assert (
        classify_documents(features, ["id"]).filter("id = 0").first().prediction == "b"
    )


def test_naive_bayes_matches_manual_calculation(spark):
    documents = {
        1: ("a", {"x": 3, "y": 1}),
        2: ("b", {"y": 2}),
        3: (None, {"x": 2, "new": 9}),
    }
    rows = [
        {"id": document_id, "label": label, "feature": feature, "weight": weight}
        for document_id, (label, feature_weights) in documents.items()
        for feature, weight in {**feature_weights, None: 1}.items()
    ]
    features = make_df(spark, "id int, label string, feature string, weight int", rows)
    likelihood_a = (4 / 6) ** 2
    likelihood_b = (1 / 4) ** 2
    predictions = rows_of(classify_documents(features, ["id"], min_documents=1))
    assert predictions[2] == (
        3,
        "a",
        pytest.approx(likelihood_a / (likelihood_a + likelihood_b), abs=1e-5),
    )
    unlabelled = features.filter("id = 3")
    assert rows_of(classify_documents(unlabelled, ["id"])) == [(3, None, None)]


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write a synthetic 40-channel snapshot where keywords predict channel type and image category.

    Views scale with the channel number and triple with a photo. Some texts are null or blank.
    """
    type_by_word = {"tablets": "Pharmaceutical", "lotion": "Cosmetics"}
    category_by_word = {"carton": "product_display", "smile": "lifestyle"}
    rng = random.Random(7)
    channel_types, posts, detections = [], [], []
    for channel_number in range(1, 41):
        channel = f"shop{channel_number}"
        type_word = rng.choice(list(type_by_word))
        channel_types.append(
            {"channel_name": channel, "channel_type": type_by_word[type_word]}
        )
        for message_id in range(60):
            category_word = rng.choice(list(category_by_word))
            has_photo = rng.random() < 0.5
            text = (
                f"{type_word} {category_word} ሰላም"
                if has_photo
                else rng.choice([type_word, None, " "])
            )
            posted_at = (
                parse_utc("2025-06-05") if message_id >= 50 else parse_utc("2025-05-05")
            )
            fields = {
                "views": 100 * channel_number * (1 + 2 * has_photo),
                "has_photo": has_photo,
            }
            posts.append(
                message(message_id, channel, text, message_date=posted_at, **fields)
            )
            detections.append(
                make_detection_row(
                    message_id,
                    "cup",
                    channel=channel,
                    category=category_by_word[category_word],
                )
            )
    tables = {
        "channel_types": channel_types,
        "raw_messages": numbered("row_id", posts),
        "raw_detections": numbered("row_id", detections),
    }
    return write_snapshot(tmp_path_factory.mktemp("planted"), tables)


def test_predicts_zero_views_without_training_data(odd):
    assert set(
        rows_of(
            predict_views(odd.messages(), parse_utc("1900-01-01")), "predicted_views"
        )
    ) == {0}
