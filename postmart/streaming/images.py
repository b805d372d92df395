"""Streaming jobs for image files, detector results and stored detections."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from postmart.operators.detectors import Detector
from postmart.operators.facts import build_detection_fact, prefilter_message_fact
from postmart.plans.detections import append_detections, store_scores, upsert_results
from postmart.plans.warehouse import Warehouse
from postmart.sources.images import build_image_inventory
from postmart.streaming.runner import for_each_batch


def score_image_files(
    files: DataFrame, warehouse: Warehouse, as_of: datetime, detector: Detector
) -> DataStreamWriter:
    """Score incoming image files and append the results to the stored detections.

    Each file's outcome is recorded in ``image_scores``; a failed image does not stop the stream.
    """

    def score_batch(batch: DataFrame, label: str) -> None:
        scores = store_scores(warehouse, build_image_inventory(batch), detector, label)
        append_detections(warehouse, scores, as_of, label)

    return for_each_batch(files, score_batch)


def merge_results(
    results: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataStreamWriter:
    """Upsert incoming detector results. Late-arriving results never overwrite newer ones."""
    return for_each_batch(
        results, lambda batch, label: upsert_results(warehouse, batch, as_of, label)
    )


def append_detection_facts(
    detections: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Enrich incoming detections from the current marts and append them to the fact table."""

    def append_batch(batch: DataFrame, label: str) -> None:
        messages = prefilter_message_fact(batch, warehouse.fct_messages.read())
        facts = build_detection_fact(batch, warehouse.dim_channels.read(), messages)
        warehouse.fct_image_detections.append(facts, label)

    return for_each_batch(detections, append_batch)
