"""Tests for reading directories into DataFrames. The files and the checksum are synthetic."""

import os

from pyspark.sql import functions as F

from postmart.plans import ingest
from postmart.sources.lake import Lake
from postmart.sources.summaries import read_summary_folder
from postmart.storage.files import FileTree, to_packed_files
from tests.support import parse_utc, make_df, get_executed_plan, rows_of, write_files

VISIBLE_PATHS = [
    "top.json",
    "d/a.json",
    "d/a b+c%é.json",
    "d/10:30.json",
    "day=1/[x].json",
]
IGNORED_PATHS = [
    "d/_shop.json",
    "_restored/d/b.json",
    "d/.b.json",
    "d/c.json._COPYING_",
]


def test_scan_uses_native_reader_and_returns_each_file_once(spark, tmp_path):
    contents = {name: name for name in VISIBLE_PATHS + IGNORED_PATHS}
    contents |= {"d/nothing.json": "", "d/.a.json.crc": "crc\0\0\0\2\0old!"}
    root = write_files(
        tmp_path / "_lake [1] {a,b}*", {**contents, "own/d/a.json": "[]"}
    )
    packed_rows = [
        {"file_path": f"p/{name}", "content": "packed"}
        for name in ("top.json", "old.json")
    ]
    packed_df = to_packed_files(
        make_df(spark, "file_path string, content string", packed_rows)
    )
    files_df = FileTree(spark, root, packed_df, prefix="p/", skipped=["own"]).scan()
    expected = {**contents, "old.json": "packed"}
    assert sorted(
        (row.file_path, row.content.decode()) for row in files_df.collect()
    ) == sorted((f"p/{name}", text) for name, text in expected.items())
    assert "FileScan binaryFile" in get_executed_plan(files_df)


def test_full_lake_and_log_reads_use_native_reader(spark, tmp_path):
    root = write_files(tmp_path, {"2025-06-10/pharma.json": '[{"message_id": 1}]'})
    for df in (Lake(spark, root).entries(), read_summary_folder(spark, root)):
        assert "FileScan binaryFile" in get_executed_plan(df)


def test_large_scan_reads_all_files_without_driver_listing(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.postmart.scannedFiles", "5")
    contents = {name: name for name in VISIBLE_PATHS + IGNORED_PATHS} | {
        "d/nothing.json": ""
    }
    files_df = FileTree(session, write_files(tmp_path, contents)).scan()
    actual = [(row.file_path, row.content.decode()) for row in files_df.collect()]
    assert sorted(actual) == sorted(contents.items())
    assert "FileScan binaryFile" not in get_executed_plan(files_df)


def test_incremental_load_broadcasts_only_changed_files(spark, tmp_path, monkeypatch):
    content = '[{"message_id": 1}]'
    original_broadcast = F.broadcast
    broadcast_counts = []
    packed_rows = [
        {"file_path": f"d/packed{n}.json", "content": content} for n in range(20)
    ]
    root = write_files(tmp_path, {f"d/written{n}.json": content for n in range(20)})
    lake = Lake(
        spark, root, make_df(spark, "file_path string, content string", packed_rows)
    )
    known_df = lake.entries(by_arrival=True)
    write_files(tmp_path, {"d/packed3.json": '[{"message_id": 2}]'})
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_counts.append(df.count()) or original_broadcast(df),
    )
    assert rows_of(lake.entries(known=known_df), "file_path", "message_id") == [
        ("d/packed3.json", 2)
    ]
    assert max(broadcast_counts) == 1


def test_incremental_load_skips_files_ingested_by_full_load(spark, warehouse, tmp_path):
    root = write_files(
        tmp_path / "lake", {"2025-06-10/pharma.json": '[{"text": "no id"}]'}
    )
    os.utime(f"{root}/2025-06-10/pharma.json", ns=(0, 1_700_000_000_123_999_000))
    for only_new in (False, True):
        ingest.load_lake(
            warehouse, Lake(spark, root), parse_utc("2025-07-01"), only_new=only_new
        )
    assert rows_of(warehouse.raw_messages.read(), "channel_name") == ["pharma"]
