"""Tests for quality heuristics against reference counts and for the classifier on held-out data."""

from collections import Counter

import numpy as np
import pytest

from postmart.llm.calibration import calibrate, sigmoid
from postmart.llm.quality import assess_quality, drop_low_quality, train_quality_model
from postmart.llm.queries import table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import data_dir, make_df

LABELS_SCHEMA = "doc_id long, quality int"


def reference_quality_counts(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(byte in b"#*$%&|<>" for byte in data),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_falls_back_to_heuristics_without_labels(choppy_spark):
    phrase = "one two three four five "
    rows = [
        (1, phrase * 2 + generate_text(1, 40)),
        (2, phrase * 2 + generate_text(2, 39)),
        (3, "a a a a a a"),
        (4, f"x <b> #1\n \n \nx <b> #1\nx <b> #1 \n{generate_text(4, 50)}"),
        (5, phrase + generate_text(5, 5)),
        (6, generate_text(6, 150_000)),
        *EDGE_CASE_ROWS,
    ]
    docs = make_documents_df(choppy_spark, rows)
    model = train_quality_model(docs, make_df(choppy_spark, LABELS_SCHEMA, []))
    actual = assess_quality(docs, model).drop("probability").collect()
    expected = [
        (
            doc_id,
            *reference_quality_counts(text),
            not reference_quality_counts(text)[-1],
        )
        for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(spark):
    docs, labels = (
        table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.where("doc_id % 2 = 0"), max_rows=1500)
    held_out_labels = labels.where("doc_id % 2 = 1")
    predictions = assess_quality(
        docs.join(held_out_labels, "doc_id", "semi"), model
    ).join(held_out_labels, "doc_id")
    predictions = predictions.where("NOT base_failed").toPandas()
    assert predictions.kept[predictions.quality == 1].mean() > 0.99
    assert predictions.kept[predictions.quality == 0].mean() < 0.1
    assert predictions.probability.mean() == pytest.approx(
        predictions.quality.mean(), abs=0.01
    )


def test_handles_edge_case_labels_and_preserves_extra_columns(spark):
    def make_row(doc_id):
        return doc_id, generate_text(doc_id, 40).replace(
            " ", " $$$ " if doc_id % 2 else " "
        )

    labels = [{"doc_id": doc_id, "quality": 1 - doc_id % 2} for doc_id in range(80)]
    labels += [
        {"doc_id": 1, "quality": 1},
        {"doc_id": 2},
        {"quality": 0},
        {"doc_id": -1, "quality": 0},
    ]
    model = train_quality_model(
        make_documents_df(spark, map(make_row, range(80))),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    docs = make_documents_df(spark, map(make_row, range(100, 106)))
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [100, 102, 104]
    assert drop_low_quality(make_documents_df(spark, []), model).collect() == []


def test_calibration_recovers_known_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = rng.random(len(margins)) < sigmoid(3 * margins - 1)
    assert calibrate(margins, labels) == pytest.approx((3, -1), abs=0.1)
