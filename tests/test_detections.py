"""Tests for scoring image directories and loading detections. Images are synthetic bytes."""

from pathlib import Path

import pytest

from postmart import schemas
from postmart.operators.detections import classify_detections
from postmart.sources.detection_csv import read_csv_lines
from tests.odd_rows import numbered, result
from tests.support import parse_utc, make_df, rows_of, write_files


@pytest.fixture
def images(tmp_path):
    return lambda contents: write_files(tmp_path / "data/raw/images", contents)


@pytest.fixture
def results(spark):
    return lambda *rows: make_df(
        spark, schemas.DETECTOR_RESULTS, numbered("result_id", rows)
    )


def read_stored_detections(warehouse, *columns):
    return rows_of(warehouse.raw_detections.read(), *columns)


def test_classifies_images_by_detected_classes(results):
    detected_classes = [
        [],
        ["person"],
        ["cup"],
        ["tie", "person", "tie"],
        ["car"],
        ["Person"],
    ]
    results_df = results(
        *[
            result("1.jpg", [(name, 0.25) for name in names])
            for names in detected_classes
        ]
    )
    expected = [
        "other",
        "lifestyle",
        "product_display",
        "promotional",
        "other",
        "other",
    ]
    assert rows_of(
        classify_detections(results_df), "result_id", "image_category"
    ) == list(enumerate(expected, 1))


def test_read_csv_lines_preserves_order_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    lines = [str(number) for number in range(500)]
    lines_df = read_csv_lines(
        session, write_files(tmp_path, {"big.csv": "\n".join(lines)})
    )
    assert lines_df.rdd.getNumPartitions() > 3
    assert [row.line_text for row in lines_df.orderBy("line_id").collect()] == lines
