"""End-to-end CLI tests, from loading an empty warehouse to running reports."""

import shlex

import pytest

from postmart.cli import main
from tests.odd_rows import HEADER
from tests.support import write_files


@pytest.fixture
def run(spark, tmp_path, capsys):
    def invoke(command, status=0):
        assert main([*shlex.split(command), "--as-of", "2025-07-01"]) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return invoke


def test_ingests_files_and_runs_reports(run, tmp_path, odd_dir):
    messages_json = '[{"message_id": 1, "date": "2025-06-30T10:00:00", "text": "Night cream", "views": 7}]'
    # The image is a synthetic two-byte stub.
    contents = {
        "lake/2025-06-30/shop.json": messages_json,
        "images/shop/1.jpg": b"\xff\xd8",
        "types.csv": "channel_name,channel_type\nShop,Cosmetics\n",
        "export.csv": f"{HEADER}\np,shop,1,cup,0.5,product_display,boxes_v1\n",
        "bad.csv": f"{HEADER}\np,shop,one,cup,0.5,product_display,boxes_v1\n",
    }
    root = write_files(tmp_path, contents)
    warehouse_arg = f"--warehouse {root}/warehouse"
    image_args = (
        f"--images {root}/images --detector postmart.operators.detectors:STAND_IN"
    )

    run(f"set-channel-types {warehouse_arg} --csv {root}/types.csv")
    run(f"load-new-files {warehouse_arg} --lake {root}/lake --checkpoint {root}/loaded")
    assert "inserted=0, skipped=1" in run(f"load {warehouse_arg} --lake {root}/lake")
    run(f"detect-new-files {warehouse_arg} {image_args} --checkpoint {root}/scored")
    assert "images_processed=0" in run(
        f"detect {warehouse_arg} {image_args} --only-new"
    )
    run(
        f"upsert-detections {warehouse_arg} --results {odd_dir}/detector_results.parquet"
    )
    assert "rows_inserted=1" in run(
        f"load-detections {warehouse_arg} --csv {root}/export.csv"
    )
    assert "no row is left" in run(
        f"load-detections {warehouse_arg} --csv {root}/bad.csv", status=1
    )
    assert "'fct_image_detections': 1" in run(f"refresh {warehouse_arg}")

    assert "0 of 8 tests" in run(f"test detections {warehouse_arg}")
    assert "0 of 11 tests" in run(f"test sources {warehouse_arg}")
    assert "night" in run(f"top-terms {warehouse_arg}")
    assert "2025-06-30" in run(f"channel-activity {warehouse_arg} --channel SHOP")
    assert "Night cream" in run(f"search 'n_ght c' {warehouse_arg}")
    assert "Cosmetics" in run(f"visual-content {warehouse_arg}")
    assert "boxes_v1" in run(f"detection-summary {warehouse_arg}")


def test_daily_job_and_maintenance_commands(run, warehouse, tmp_path, odd_dir):
    warehouse_arg = f"--warehouse {warehouse.root}"
    lake_arg = f"--lake {tmp_path}/lake"
    fetched_arg = f"--fetched {odd_dir}/fetched_messages.parquet"
    attempts_arg = f"--attempts {odd_dir}/scrape_attempts.parquet"

    assert "inserted=11" in run(
        f"daily {warehouse_arg} {lake_arg} {attempts_arg} {fetched_arg} --since 2000-01-01"
    )
    assert "total_messages" in run(f"latest-run --logs {warehouse.log_folder}")
    assert "'changed': 1" in run(f"refresh-counts {warehouse_arg} {fetched_arg}")
    run(f"compact {warehouse_arg} {lake_arg}")
    assert warehouse.compacted_lake.read().count() == 15
    for _ in range(3):
        run(f"rebuild dim_dates {warehouse_arg}")
    (unused_dir,) = run(f"unused-folders {warehouse_arg}").split()
    assert "dim_dates/write=000000001-" in unused_dir

    log_dir = write_files(
        tmp_path / "logs", {"scrape_summary_1.json": '{"a": {"total_images": 987}}'}
    )
    assert "987" in run(f"run-totals --logs {log_dir}")


def test_catch_up_loads_landing_files_into_staging(run, odd, warehouse, tmp_path):
    odd["raw_messages"].write.parquet(f"{tmp_path}/landing")
    stream_args = f"--landing {tmp_path}/landing --checkpoint {tmp_path}/checkpoint"
    run(f"catch-up staging --warehouse {warehouse.root} {stream_args}")
    assert warehouse.staged_messages.read().count() == odd.staged().count()


def test_invalid_input_prints_error_and_exits_with_status_one(run, tmp_path):
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    write_files(
        tmp_path, {"types.csv": "channel_name,channel_type\na,Medical\nA,Cosmetics\n"}
    )
    assert "unique" in run(
        f"set-channel-types {warehouse_arg} --csv {tmp_path}/types.csv", status=1
    )
    assert "limit must be 1 to 50" in run(
        f"top-terms {warehouse_arg} --limit 0", status=1
    )
    assert "no lake" in run(f"load {warehouse_arg} --lake {tmp_path}/nowhere", status=1)


def test_snapshot_query_writes_parquet_output(run, spark, tmp_path, odd_dir):
    run(f"query image_category_shares {odd_dir} --output {tmp_path}/shares")
    assert spark.read.parquet(f"{tmp_path}/shares").count() == 4
