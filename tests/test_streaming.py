"""Streaming tests on real directories: late data, duplicates and batch replay after a restart."""

import json
import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from postmart import schemas
from postmart.operators.engagement import compute_engagement_growth
from postmart.plans.ingest import ingest_messages
from postmart.queries.replay import replay, replay_in_order
from postmart.queries.snapshot import AS_OF
from postmart.sources.lake import Lake
from postmart.streaming import images, messages
from postmart.streaming.runner import (
    run_available_now,
    for_each_batch,
    read_parquet_stream,
)
from tests.odd_rows import message, make_message_row, result
from tests.support import parse_utc, make_df, rows_of, write_files


class StreamHarness:
    """Test harness that runs a streaming job with its own landing directory and checkpoint."""

    def __init__(self, spark, base_dir, schema, job):
        self.spark = spark
        self.schema = schema
        self.job = job
        self.landing = f"{base_dir}/landing"
        self.checkpoint = f"{base_dir}/checkpoint"

    def deliver(self, *rows):
        make_df(self.spark, self.schema, list(rows)).write.mode("append").parquet(
            self.landing
        )
        self.resume()

    def resume(self):
        run_available_now(
            self.job(read_parquet_stream(self.spark, self.landing, self.schema)),
            self.checkpoint,
        )

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between writing and committing."""
        commits_dir = Path(self.checkpoint, "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path, warehouse):
    def make_harness(schema, job, *job_args):
        return StreamHarness(
            spark, tmp_path, schema, lambda stream: job(stream, warehouse, *job_args)
        )

    return make_harness


def test_late_message_updates_its_event_date_exactly_once(feed, warehouse):
    harness = feed(schemas.RAW_MESSAGES, messages.track_daily_activity, AS_OF)
    harness.deliver(message(1, message_date=parse_utc("2024-01-01")), message(2))
    harness.deliver(
        message(3, message_date=parse_utc("2024-01-01 23:59"), has_photo=True)
    )
    harness.forget_last_commit()
    harness.resume()
    assert rows_of(warehouse.daily_activity.read()) == [
        ("pharma", date(2024, 1, 1), 2, 20, 1),
        ("pharma", date(2025, 6, 10), 1, 10, 0),
    ]
    assert not Path(harness.checkpoint, "state").exists()


def test_replayed_batch_does_not_double_count_terms(feed, warehouse):
    harness = feed(schemas.RAW_MESSAGES, messages.track_terms, AS_OF)
    harness.deliver(message(1, text="cream Cream"))
    harness.forget_last_commit()
    harness.resume()
    harness.deliver(message(2, text="cream"))
    assert rows_of(warehouse.monthly_terms.read()) == [
        (date(2025, 6, 1), "cream", 3, 2, 30)
    ]


def test_failure_between_sink_writes_does_not_lose_or_duplicate_rows(feed, warehouse):
    harness = feed(schemas.RAW_MESSAGES, messages.split_staging, AS_OF)
    harness.deliver(message(1), message(None, views=-1))
    (commit,) = Path(warehouse.quarantine.path).glob("_commits/0*")
    commit.rename(commit.with_name(".draft"))
    warehouse.quarantine = replace(warehouse.quarantine)
    harness.forget_last_commit()
    harness.resume()
    assert rows_of(warehouse.staged_messages.read(), "message_id") == [1]
    assert rows_of(warehouse.quarantine.read(), "reason") == ["null_id"]


def test_engagement_readings_are_deduplicated_across_batches(feed, warehouse):
    earlier_row = make_message_row(1, 1, views=5, fetch_id=1)
    later_row = make_message_row(2, 1, views=9, fetch_id=2)
    harness = feed(schemas.FETCHED_MESSAGES, messages.track_engagement)
    harness.deliver(later_row, later_row)
    harness.deliver(earlier_row, later_row)
    harness.forget_last_commit()
    harness.resume()
    growth = compute_engagement_growth(warehouse.latest_engagement.read())
    assert rows_of(growth, "reading_count", "last_views", "view_growth") == [(2, 9, 4)]


def test_out_of_order_result_updates_model_name_but_not_confidence(feed, warehouse):
    harness = feed(schemas.DETECTOR_RESULTS, images.merge_results, AS_OF)
    harness.deliver(result("1.jpg", [("cup", 0.9)], model="new", result_id=2))
    harness.deliver(result("1.jpg", [("cup", 0.3)], model="old", result_id=1))
    assert rows_of(warehouse.raw_detections.read(), "confidence", "model_name") == [
        (0.9, "old")
    ]


def test_lake_files_are_loaded_incrementally(spark, warehouse, tmp_path):
    lake_dir = tmp_path / "lake"

    def write_lake_file(volume, content, mtime):
        write_files(lake_dir, {f"{volume}/2025-06-10/pharma.json": content})
        os.utime(lake_dir / volume / "2025-06-10/pharma.json", (mtime, mtime))

    def load():
        run_available_now(
            messages.poll_lake(Lake(spark, lake_dir), warehouse, AS_OF),
            f"{tmp_path}/checkpoint",
        )
        return rows_of(warehouse.raw_messages.read(), "message_id", "message_text")

    base_mtime = 365 * 86_400
    write_lake_file(
        "z", json.dumps([{"message_id": 1, "text": "earliest"}, {}]), base_mtime
    )
    write_lake_file(
        "a", json.dumps([{"message_id": 1, "text": "later"}]), base_mtime + 1
    )
    # This file is intentionally truncated.
    write_lake_file("b", "[{", base_mtime + 2)
    assert load() == load() == [(None, ""), (1, "earliest")]
    write_lake_file("restored", json.dumps([{"message_id": 1}, {"message_id": 2}]), 1)
    assert load() == [(None, ""), (1, "earliest"), (2, "")]

    write_lake_file(
        "z",
        json.dumps([{"message_id": 1}, {}, {"message_id": 3, "text": "grown"}]),
        base_mtime,
    )
    fetched = make_df(
        spark,
        schemas.FETCHED_MESSAGES,
        [make_message_row(1, 4, text="ingested", fetch_id=1)],
    )
    ingest_messages(Lake(spark, lake_dir), fetched)
    assert load() == [
        (None, ""),
        (1, "earliest"),
        (2, ""),
        (3, "grown"),
        (4, "ingested"),
    ]


def test_replay_delivers_each_row_exactly_once_across_micro_batches(spark):
    batches = {}

    def record_batch(batch_df, batch_label):
        batches[batch_label] = rows_of(batch_df, "id")

    def build_writer(stream):
        return for_each_batch(stream, record_batch)

    replay_in_order(spark.range(100), build_writer, ["id"])
    replay(spark.range(100), build_writer, "id")
    ids_per_batch = list(batches.values())
    assert len(ids_per_batch) == 6
    assert (
        sum(ids_per_batch[:3], [])
        == sorted(sum(ids_per_batch[3:], []))
        == list(range(100))
    )
