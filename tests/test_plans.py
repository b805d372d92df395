"""Tests for the physical plan properties that let the jobs scale to large tables."""

import re

import pyarrow.parquet as pq
import pytest

from postmart.operators.loading import find_first_new_entries
from postmart.queries.catalog import QUERIES
from postmart.queries.snapshot import AS_OF, Snapshot
from postmart.reports.activity import channel_activity
from postmart.storage.scratch import materialize
from tests.support import get_executed_plan

STANDARD_REPORTS = [name for name in QUERIES if name.startswith("report_")]


@pytest.fixture(scope="module")
def plan(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return lambda name: get_executed_plan(QUERIES[name](session, odd_dir))


def get_scanned_columns(plan_text):
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan_text)))
    )


@pytest.mark.parametrize("name", [*STANDARD_REPORTS, "run_data_tests"])
def test_plan_has_no_cross_joins_or_python_udfs(plan, name):
    assert not re.search("Cartesian|NestedLoop|Python|MapInArrow", plan(name))


@pytest.mark.parametrize(
    "name",
    ["stg_messages", "shape_message_records", "image_file_inventory"],
)
def test_row_level_transformations_do_not_shuffle(plan, name):
    assert "hashpartitioning" not in plan(name)


@pytest.mark.parametrize(
    "name",
    [
        "image_coverage",
        "pending_image_downloads",
        "channel_daily_series",
        "report_visual_content",
    ],
)
def test_unused_text_and_image_columns_are_pruned(plan, name):
    scanned_columns = get_scanned_columns(plan(name))
    assert scanned_columns and not scanned_columns & {"message_text", "content"}


def test_lake_files_are_parsed_once_without_shuffle(plan, wary_spark, odd_dir):
    assert "Exchange" not in get_executed_plan(
        Snapshot(wary_spark, odd_dir).lake().records()
    )
    assert plan("lake_raw_reconciliation").count("from_json") == 1


def test_data_tests_share_one_scan_per_table(plan):
    assert plan("source_data_tests").count("FileScan") == 2


def test_loader_deduplicates_without_reading_message_text(wary_spark, odd_dir):
    snapshot = Snapshot(wary_spark, odd_dir)
    first_entries = find_first_new_entries(
        materialize(snapshot.lake().entries()), snapshot["raw_messages"]
    )
    assert "message_text" not in get_executed_plan(first_entries)


def test_visual_content_report_does_not_rescan_raw_messages(plan):
    assert "raw_messages" not in plan("report_visual_content")


def test_channel_filter_pushdown_allows_row_group_skipping(odd):
    warehouse = odd.warehouse("dim_channels", "fct_messages")
    facts = warehouse.fct_messages.read()
    channels = warehouse.dim_channels.read()
    for path in facts.inputFiles():
        keys = pq.read_table(path, partitioning=None)["channel_key"].to_pylist()
        assert "month_key=" in path and keys == sorted(keys)
    plan_lines = get_executed_plan(
        channel_activity(facts, channels, AS_OF, channel="vet")
    ).splitlines()
    (fact_scan,) = [
        line for line in plan_lines if re.search("FileScan.*has_image", line)
    ]
    assert "EqualTo(channel_key" in fact_scan
