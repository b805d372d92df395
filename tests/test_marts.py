"""Tests for full builds and incremental updates of the data marts."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from postmart import schemas
from postmart.errors import DataTestsFailed, InvalidParameter
from postmart.operators.staging import stage_messages
from postmart.plans import incremental, marts
from postmart.plans.warehouse import Warehouse
from postmart.queries.marts import publish_named_marts
from postmart.queries.snapshot import AS_OF
from tests.odd_rows import message, numbered
from tests.support import (
    parse_utc,
    connect_duckdb,
    get_file_mtimes,
    make_df,
    rows_of,
    run_sql_query,
)


@pytest.fixture
def raw(spark):
    return lambda *rows: make_df(
        spark, schemas.STORED_MESSAGES, numbered("row_id", rows)
    )


def test_whitespace_padded_channel_name_gets_default_type(raw, odd):
    raw_messages = raw(message(1, "PHARMA"), message(2, " pharma"), message(3, "new"))
    staged = stage_messages(raw_messages, odd["channel_types"], AS_OF)
    assert rows_of(staged, "message_id", "channel_name", "channel_type") == [
        (1, "pharma", "Pharmaceutical"),
        (2, "pharma", "Medical"),
        (3, "new", "Medical"),
    ]


def test_staging_view_reflects_raw_table_appends(spark, warehouse, raw):
    marts.create_staging_view(warehouse, parse_utc("2025-06-15"))
    assert spark.table("stg_messages").isEmpty()
    other_writer = Warehouse(spark, warehouse.root)
    other_writer.raw_messages.append(
        raw(message(1), message(2, message_date=parse_utc("2025-06-16")))
    )
    assert rows_of(spark.sql("SELECT * FROM stg_messages"), "message_id") == [1]


@pytest.mark.parametrize(
    ("posted", "first", "last"),
    [
        ("2025-06-10", date(2025, 6, 9), date(2025, 7, 10)),
        ("2019-12-15", date(2020, 1, 1), date(2020, 1, 14)),
        ("2019-01-01", None, None),
    ],
)
def test_date_dimension_range_is_padded_and_clamped_to_start_date(
    warehouse, raw, posted, first, last
):
    warehouse.raw_messages.append(raw(message(1, message_date=parse_utc(posted))))
    days = rows_of(marts.Models(warehouse, AS_OF)["dim_dates"], "full_date")
    assert (min(days, default=None), max(days, default=None)) == (first, last)


def test_date_dimension_rebuild_uses_current_staging_data(warehouse, raw):
    warehouse.raw_messages.append(raw(message(1, message_date=parse_utc("2025-01-10"))))
    marts.rebuild_mart(warehouse, "dim_channels", AS_OF)
    warehouse.raw_messages.append(raw(message(2)))
    marts.rebuild_mart(warehouse, "dim_dates", AS_OF)
    assert max(rows_of(warehouse.dim_dates.read(), "full_date")) == date(2025, 7, 10)


def test_published_marts_reflect_loads_and_rebuilds_across_sessions(spark, sample_dir):
    stats = {
        row[:2]: row[2:] for row in rows_of(publish_named_marts(spark, sample_dir))
    }
    models = (marts.STAGING_VIEW, *marts.MARTS)

    def get_changed_models(phase):
        return {name for name in models if stats[phase, name] != stats[phase - 1, name]}

    assert (get_changed_models(2), get_changed_models(3)) == (
        {"stg_messages"},
        {"dim_dates"},
    )
    with connect_duckdb(sample_dir) as connection:
        for name in models:
            expected = run_sql_query(connection, name).to_pandas()
            expected_views = (
                expected.view_count.sum() if "view_count" in expected else None
            )
            assert stats[4, name][:2] == (len(expected), expected_views)


def test_failed_data_tests_keep_tables_and_warnings_do_not_fail_refresh(warehouse, raw):
    warehouse.raw_messages.append(raw(message(1)))
    assert marts.refresh_marts(warehouse, AS_OF).verdict.status == "success"

    warehouse.raw_messages.append(raw(message(1, "Pharma")))
    error_report = marts.refresh_marts(warehouse, AS_OF)
    with pytest.raises(DataTestsFailed, match=r"unique\(fct_messages.message_key\)"):
        error_report.verdict.enforce()
    assert warehouse.fct_messages.read().count() == 2

    warning_report = marts.refresh_marts(warehouse, AS_OF, severity="warn")
    assert (warning_report.verdict.status, len(warning_report.verdict.failed)) == (
        "success",
        1,
    )
    assert warning_report.row_counts == error_report.row_counts


def test_single_mart_rebuild_uses_stored_upstream_marts(odd, raw):
    warehouse = odd.warehouse(*marts.MARTS)
    expected_rows = rows_of(warehouse.fct_image_detections.read())
    mtimes_before = get_file_mtimes(warehouse.root.removeprefix("file:"))
    assert mtimes_before

    warehouse.raw_messages = replace(warehouse.raw_messages, seed=None)
    marts.rebuild_mart(warehouse, "fct_image_detections", AS_OF)
    assert rows_of(warehouse.fct_image_detections.read()) == expected_rows
    changed_files = (
        get_file_mtimes(warehouse.root.removeprefix("file:")).items()
        ^ mtimes_before.items()
    )
    assert all("fct_image_detections" in path.parts for path, _ in changed_files)
    with pytest.raises(InvalidParameter):
        marts.rebuild_mart(warehouse, "raw_messages", AS_OF)


def test_late_batch_writes_only_affected_partitions_and_is_idempotent(warehouse, odd):
    staged = odd.staged()
    late_batch = staged.where("message_date_day = '2019-12-31'")
    incremental.add_messages_by_day(warehouse, staged, "first")
    mtimes_before = get_file_mtimes(warehouse.root)
    for _ in range(2):
        incremental.add_messages_by_day(warehouse, late_batch, "late")
    changed_files = get_file_mtimes(warehouse.root).items() ^ mtimes_before.items()
    partitions = {
        Path(path).parent.name for path, _ in changed_files if path.suffix == ".parquet"
    }
    assert partitions == {"message_date_day=2019-12-31"}
    assert warehouse.messages_by_day.read().count() == staged.count() + 1


def test_channel_dimension_merge_is_idempotent(warehouse, odd):
    for _ in range(2):
        merged = incremental.update_channel_dimension(
            warehouse, odd.staged(), AS_OF, "batch"
        )
        assert sum(rows_of(merged, "total_posts")) == odd.staged().count()


def test_engagement_refresh_preserves_rows_and_is_idempotent(odd):
    warehouse = odd.warehouse()
    updated = incremental.refresh_engagement(warehouse, odd["fetched_messages"])
    stored = warehouse.raw_messages.read()
    without_counters = odd["raw_messages"].drop("views", "forwards")
    assert rows_of(stored, *without_counters.columns) == rows_of(without_counters)
    new_views = set(rows_of(updated, "row_id", "views"))
    assert new_views and new_views < set(rows_of(stored, "row_id", "views"))
    assert incremental.refresh_engagement(warehouse, odd["fetched_messages"]).isEmpty()
