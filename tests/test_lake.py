"""Tests for ingestion, loading and compaction on real directories. Corrupt files are synthetic."""

import json
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import TaskContext

from postmart import schemas
from postmart.errors import ConcurrentWrite, MissingInput
from postmart.plans import ingest
from postmart.plans.ingest import IngestReport, LoadReport
from postmart.plans.warehouse import Warehouse
from postmart.queries.snapshot import AS_OF
from postmart.sources.lake import Lake
from postmart.sources.summaries import (
    get_latest_totals,
    read_summary_folder,
    compute_run_totals,
)
from tests.odd_rows import PHOTO, numbered, make_message_row
from tests.support import parse_utc, get_file_mtimes, make_df, rows_of, write_files


def records(*ids, text="stored"):
    common_fields = {"date": "2025-06-10T12:00:00Z", "text": text}
    return json.dumps(
        [{"message_id": message_id, **common_fields} for message_id in ids]
    )


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def fetched(spark):
    return lambda *rows: make_df(
        spark, schemas.FETCHED_MESSAGES, numbered("fetch_id", rows)
    )


def write_lake_files(lake, contents):
    write_files(Path(lake.root), contents)


def test_missing_lake_raises_and_empty_lake_loads_no_rows(warehouse, lake):
    with pytest.raises(MissingInput):
        ingest.load_lake(warehouse, lake, AS_OF)
    Path(lake.root).mkdir()
    assert ingest.load_lake(warehouse, lake, AS_OF) == LoadReport(0, 0, 0, 0)
    assert warehouse.raw_messages.exists()


def test_reload_inserts_only_records_with_null_id(warehouse, lake):
    write_lake_files(
        lake,
        {
            "b/2025-06-10/a b+c%é.json": records(1, 2, text="later path"),
            "a/2025-06-10/a b+c%é.json": records(1, 1, None, None),
            "2025-06-10/cut.json": records(3)[:-2],
            "2025-06-10/latin.json": b'[{"text": "\xe9"}]',
            "2025-06-10/empty.json": "[]",
            "2025-06-10/notes.txt": records(4),
        },
    )
    assert ingest.load_lake(warehouse, lake, AS_OF) == LoadReport(2, 4, 2, 2)
    raw_table = warehouse.raw_messages
    assert rows_of(
        raw_table.read().filter("message_id > 0"), "channel_name", "message_text"
    ) == [
        ("a b+c%é", "later path"),
        ("a b+c%é", "stored"),
    ]
    bad_paths = rows_of(
        warehouse.load_log.read().filter("status = 'error'"), "file_path"
    )
    assert [Path(path).name for path in bad_paths] == ["cut.json", "latin.json"]

    assert ingest.load_lake(warehouse, lake, AS_OF) == LoadReport(2, 2, 4, 2)
    assert len(set(rows_of(raw_table.read(), "row_id"))) == 6


def test_load_discovers_json_files_regardless_of_name_or_size(warehouse, lake):
    contents = {
        "d/good.json": records(1),
        "d/_shop.json": records(1),
        "d/nothing.json": "",
    }
    write_lake_files(
        lake, {**contents, "_restored/d/.b.json": records(1), "top.json": records(1)}
    )
    assert ingest.load_lake(warehouse, lake, AS_OF) == LoadReport(4, 4, 0, 1)


def test_incremental_load_reads_only_new_and_modified_files(warehouse, lake, fetched):
    def load():
        return ingest.load_lake(warehouse, lake, AS_OF, only_new=True)

    write_lake_files(
        lake,
        {"2025-06-10/pharma.json": records(1, None), "2025-06-10/vet.json": records(1)},
    )
    ingest.ingest_messages(lake, fetched(make_message_row(1, 9, "shop")))
    assert load() == LoadReport(3, 4, 0, 0)

    # Corrupt the file but preserve its size and mtime, so a re-read would report a bad file.
    unchanged_path = Path(lake.root, "2025-06-10/vet.json")
    original_stat = unchanged_path.stat()
    unchanged_path.write_text("?" * original_stat.st_size)
    os.utime(unchanged_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    batch = fetched(
        make_message_row(1, 1), make_message_row(1, 2), make_message_row(1, 5, "new")
    )
    ingest.ingest_messages(lake, batch, day_files_in="")
    merged_records = json.loads(Path(lake.root, "2025-06-10/pharma.json").read_text())
    assert [record["message_id"] for record in merged_records] == [1, None, 2]
    assert load() == LoadReport(2, 2, 2, 0)
    assert load() == LoadReport(0, 0, 0, 0)


def test_concurrent_loads_do_not_insert_duplicates(spark, warehouse, lake):
    write_lake_files(lake, {"2025-06-10/pharma.json": records(1, 2)})
    writers = [Warehouse(spark, warehouse.root) for _ in range(2)]
    with ThreadPoolExecutor(2) as pool:
        futures = [
            pool.submit(ingest.load_lake, writer, lake, AS_OF) for writer in writers
        ]
    assert all(
        isinstance(future.exception(), ConcurrentWrite | None) for future in futures
    )
    assert rows_of(warehouse.raw_messages.read(), "message_id") == [1, 2]


@pytest.mark.parametrize(
    "content",
    [
        "[{'views': 1}]",
        '[{"x": NaN}]',
        "[{},]",
        '[{"x": "a\nb"}]',
        '[{}],"x":1',
        '[{}],"complete":true} junk',
        '[{"date": "2025-0601T10:00"}]',
    ],
)
def test_nonstandard_json_is_recorded_as_bad_file(warehouse, lake, content):
    write_lake_files(
        lake, {"2025-06-10/pharma.json": content, "2025-06-10/good.json": records(1)}
    )
    assert rows_of(ingest.read_lake(warehouse, lake), "channel_name") == ["good"]
    (bad_path,) = rows_of(warehouse.bad_lake_files.read(), "file_path")
    assert bad_path.endswith("2025-06-10/pharma.json")


def test_ingest_preserves_existing_records_and_is_idempotent(lake, fetched):
    write_lake_files(
        lake,
        {"2025-06-10/pharma.json": records(1), "2025-06-09/pharma.json": records(2)},
    )
    mtimes_before = get_file_mtimes(lake.root)
    batch = fetched(
        make_message_row(1, 1, "@Pharma", "newer text"),
        make_message_row(
            1, 2, "@Pharma", "another day", media_type=PHOTO, download_ok=True
        ),
        make_message_row(2, 2, "pharma", "later attempt"),
        make_message_row(2, 3, "vet", message_date=parse_utc("2025-06-11")),
        make_message_row(2, 4, message_date=None),
    )
    for _ in range(2):
        assert ingest.ingest_messages(lake, batch) == IngestReport(4, 1, 1)
        assert rows_of(lake.records(), "lake_day", "channel_name", "message_text") == [
            ("2025-06-09", "pharma", "stored"),
            ("2025-06-10", "pharma", "another day"),
            ("2025-06-10", "pharma", "stored"),
            ("2025-06-11", "vet", ""),
        ]
    assert mtimes_before.items() <= get_file_mtimes(lake.root).items()
    assert rows_of(
        lake.records(["2025-06-10", "2025-06-11"], "pharma"), "message_id"
    ) == [1, 2]

    (output_path,) = Path(lake.root).rglob("lake_day=2025-06-10/*.json")
    record = json.loads(output_path.read_text())
    assert record["entities"] == []
    assert record["media"] == {
        "has_photo": True,
        "local_path": "data/raw/images/pharma/2.jpg",
        "type": PHOTO,
    }


def test_day_filter_prunes_files_from_other_days(lake):
    write_lake_files(
        lake,
        {"2025-06-10/pharma.json": records(1), "2025-06-09/pharma.json": records(2)},
    )
    single_day_df = lake.records(["2025-06-10"])
    Path(lake.root, "2025-06-09/pharma.json").unlink()
    assert rows_of(single_day_df, "message_id") == [1]


def test_load_since_filters_files_by_modification_time(warehouse, lake, fetched):
    write_lake_files(
        lake, {"2025-06-10/old.json": records(1), "2025-06-10/new.json": records(2)}
    )
    ingest.ingest_messages(lake, fetched(make_message_row(1, 3)))
    for path in [
        *Path(lake.root).rglob("old.json"),
        *Path(lake.root).rglob("part-*.json"),
    ]:
        os.utime(path, (1, 1))
    ingest.ingest_messages(lake, fetched(make_message_row(1, 4)))
    ingest.load_lake(warehouse, lake, AS_OF, since=parse_utc("2000-01-01"))
    assert rows_of(warehouse.raw_messages.read(), "message_id") == [2, 4]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, warehouse, tmp_path):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

    rows = [
        {"file_path": f"day/c{n}.json", "content": records(n, None)} for n in range(20)
    ]
    files = make_df(spark, schemas.LAKE_FILES, rows).mapInArrow(
        fail_first_attempt, schemas.LAKE_FILES
    )
    report = ingest.load_lake(warehouse, Lake(spark, tmp_path / "lake", files), AS_OF)
    assert report == LoadReport(20, 40, 0, 0)
    assert len(set(rows_of(warehouse.raw_messages.read(), "row_id"))) == 40


def test_daily_job_creates_lake_and_writes_one_summary_per_run(warehouse, lake, odd):
    ingested, loaded = ingest.run_daily(
        warehouse, lake, odd["scrape_attempts"], odd["fetched_messages"], AS_OF
    )
    assert (ingested.total_messages, ingested.total_images, loaded.inserted) == (
        17,
        2,
        11,
    )

    files = sorted(Path(warehouse.log_folder).glob("*.json"))
    summaries = read_summary_folder(warehouse.spark, warehouse.log_folder)
    totals = compute_run_totals(summaries).orderBy("file_path").collect()
    channel_counts = sorted(
        (run.file_path[-6], run.channels_ok, run.channels_failed) for run in totals
    )
    assert channel_counts == [("1", 3, 0), ("2", 0, 3), ("3", 1, 1)]
    (latest_summary,) = [
        json.loads(path.read_text()) for path in files if path.stem.endswith("_3")
    ]
    assert latest_summary["GONE"] == {"status": "error", "reason": "still not found"}
    assert latest_summary["@ spaced"]["dates_scraped"] == ["2025-06-10"]
    assert totals[-1].is_latest
    assert get_latest_totals(summaries)["total_messages"] == totals[-1].total_messages


def test_large_run_with_special_characters_writes_single_summary_file(
    spark, warehouse, fetched
):
    handles = [f'c{n}"\\{{\n💊' for n in range(10_001)]
    run = {"run_id": 7, "started_at": parse_utc("2025-06-10 01:02:03.9")}
    rows = numbered(
        "attempt_id", [{**run, "channel_handle": handle} for handle in handles]
    )
    for _ in range(2):
        ingest.write_run_summaries(
            warehouse, make_df(spark, schemas.SCRAPE_ATTEMPTS, rows), fetched()
        )
        (summary_path,) = Path(warehouse.log_folder).iterdir()
        assert summary_path.name == "scrape_summary_20250610_010203_7.json"
        assert list(json.loads(summary_path.read_text())) == sorted(handles)


def test_compaction_preserves_nested_fields_and_is_idempotent(warehouse, lake, fetched):
    record = {
        "media": {"type": PHOTO},
        "entities": [{"type": "tag", "offset": 1, "length": 2}],
    }
    write_lake_files(
        lake,
        {
            "2025-06-10/pharma.json": json.dumps([{}, record]),
            "2025-06-11/cut.json": "[",
        },
    )
    ingest.ingest_messages(
        lake, fetched(make_message_row(1, 7, entities=record["entities"]))
    )
    for _ in range(2):
        ingest.compact_lake(warehouse, lake)
    compacted = warehouse.compacted_lake.read()
    assert rows_of(
        compacted, "record_position", "message_id", "media.type", "entities"
    ) == [
        (None, 7, None, record["entities"]),
        (0, None, None, None),
        (1, None, PHOTO, record["entities"]),
    ]
    (bad_path,) = rows_of(warehouse.bad_lake_files.read(), "file_path")
    assert bad_path.endswith("2025-06-11/cut.json")


def test_reads_summaries_from_folder(spark, tmp_path):
    contents = {
        "scrape_summary_20250102_000000.json": '{"a": {"total_images": 1, "total_images": 2}}',
        "old/scrape_summary_20250101_000000.json": "[]",
        "scraper.log": "text",
    }
    totals = compute_run_totals(
        read_summary_folder(spark, write_files(tmp_path, contents))
    )
    assert rows_of(totals, "readable", "total_images", "is_latest") == [
        (False, 0, False),
        (True, 2, True),
    ]
