"""Tests for table storage, the commit log and scratch tables."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from postmart.errors import (
    ConcurrentWrite,
    InvalidParameter,
    MissingInput,
    WarehouseError,
)
from postmart.storage.commits import Commit, CommitLog
from postmart.storage.scratch import (
    materialize,
    create_scratch_folder,
    write_scratch_table,
)
from postmart.storage.table import Table
from tests.support import get_file_mtimes, make_df, get_executed_plan, rows_of

SCHEMA = "k int, v string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/table", SCHEMA, key=["k"], required=["v"])


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, SCHEMA, [{"k": k, "v": v} for k, v in pairs])


def test_unwritten_table_is_empty(table):
    assert not table.exists()
    assert table.read().columns == ["k", "v"] and table.read().isEmpty()
    with pytest.raises(MissingInput):
        table.rows_of("never")


def test_append_upsert_and_replace(table, rows):
    table.append(rows((1, "a"), (2, "b")))
    table.upsert(rows((2, "c"), (3, "d")))
    table.upsert(rows((3, "e")))
    table.append(rows((4, "f")))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("k > 2"))
    assert rows_of(snapshot_df) == [(1, "a"), (2, "c"), (3, "e"), (4, "f")]
    assert rows_of(table.read()) == [(3, "e"), (4, "f")]


def test_replaced_folders_are_listed_as_unused_after_two_later_writes(table, rows):
    table.append(rows((1, "a")), "old")
    (old_folder,) = Path(table.path).glob("write=*")
    table.compact()
    assert table.unused_folders() == []
    for key in (2, 3, 4):
        table.append(rows((key, "b")))
        assert table.unused_folders() == [str(old_folder)]


def test_append_is_idempotent_per_label(table, rows):
    table.append(rows((1, "a")), "batch-1")
    table.append(rows((2, "b")), "batch-1")
    assert rows_of(table.read()) == rows_of(table.rows_of("batch-1")) == [(1, "a")]
    with pytest.raises(InvalidParameter):
        table.append(rows(), "../elsewhere")


def test_failed_write_leaves_table_unchanged_and_can_be_retried(table, rows):
    table.append(rows((1, "a")))
    with pytest.raises(PySparkException, match="v must not be null"):
        table.replace(rows((2, "b"), (3, None)), "retried")
    assert rows_of(table.read()) == [(1, "a")]
    table.replace(rows((2, "b")), "retried")
    assert rows_of(table.read()) == [(2, "b")]


def test_uncommitted_files_are_ignored(table, rows):
    rows((1, "a")).write.parquet(f"{table.path}/write=000000001-stopped")
    assert table.read().isEmpty() and not table.has_write("stopped")
    assert table.spark.sql(table.sql()).isEmpty()


def test_append_with_stale_version_raises_concurrent_write(table, rows):
    version = table.version()
    replace(table).append(rows((1, "first")))
    with pytest.raises(ConcurrentWrite):
        table.append(rows((1, "second")), after=version)
    assert rows_of(table.read()) == [(1, "first")]


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    def commit(version, name):
        CommitLog(spark, str(tmp_path)).add(version, Commit(name, name, 1, False, []))

    with ThreadPoolExecutor(6) as pool:
        for version in range(1, 11):
            futures = {name: pool.submit(commit, version, name) for name in "abcdef"}
            (winner,) = [
                name for name, future in futures.items() if not future.exception()
            ]
            assert CommitLog(spark, str(tmp_path)).all()[-1].write == winner


def test_seed_is_read_in_place_and_never_modified(table, rows, tmp_path):
    seed_path = f"{tmp_path}/seed"
    rows((1, "a"), (2, "b")).write.parquet(seed_path)
    mtimes_before = get_file_mtimes(seed_path)
    seeded_table = replace(table, seed=seed_path)
    seeded_table.upsert(rows((2, "c")))
    assert rows_of(seeded_table.read()) == [(1, "a"), (2, "c")]
    seeded_table.replace(rows())
    assert seeded_table.read().isEmpty() and get_file_mtimes(seed_path) == mtimes_before


def test_upsert_rewrites_only_affected_partitions(table, rows):
    partitioned = replace(table, partition_by="tens", partition_as="k div 10")
    partitioned.append(rows((1, "a"), (11, "b"), (12, "c"), (None, "d")))

    def get_unaffected_file_mtimes():
        files = Path(table.path).glob("*/tens=[!1]*/*.parquet")
        return {path: path.stat().st_mtime_ns for path in files}

    mtimes_before = get_unaffected_file_mtimes()
    for batch_id in (*range(20), 3):
        partitioned.upsert(rows((11, str(batch_id))), f"batch-{batch_id}")
    assert rows_of(partitioned.read()) == [(None, "d"), (1, "a"), (11, "19"), (12, "c")]
    assert get_unaffected_file_mtimes() == mtimes_before and len(mtimes_before) == 2
    assert "Join" not in get_executed_plan(partitioned.read())
    assert len(partitioned.unused_folders()) == 18


def test_batch_scans_only_matching_partitions(table, rows):
    by_tens = replace(
        table, partition_by="tens", partition_as="k div 10", fixed_partitions=True
    )
    by_tens.append(rows((1, "a"), (11, "b")))
    (other_partition_file,) = Path(table.path).glob("*/tens=0/*.parquet")
    other_partition_file.write_text("spoilt on purpose")
    by_tens.upsert(rows((11, "c")))
    assert rows_of(by_tens.matching(rows((11, "?")))) == [(11, "c")]


def test_sql_query_matches_read_after_each_write_mode(spark, table, rows, tmp_path):
    rows((1, "a"), (12, "b")).write.parquet(f"{tmp_path}/seed")
    table = replace(
        table, seed=f"{tmp_path}/seed", partition_by="tens", partition_as="k div 10"
    )
    query = table.sql()
    assert rows_of(spark.sql(query)) == [(1, "a", 0), (12, "b", 1)]
    for write, key in (
        (table.append, 2),
        (table.upsert, 1),
        (table.upsert, 12),
        (table.replace, 3),
    ):
        write(rows((key, "new")))
        assert rows_of(spark.sql(query), "k", "v") == rows_of(table.read())


def test_read_supports_partition_pruning(table, rows):
    partitioned = replace(table, partition_by="k")
    partitioned.append(rows((1, "a"), (2, "b")))
    partitioned.append(rows())
    partitioned.append(rows((2, "c")))
    filtered_df = partitioned.read().filter("k = 2")
    assert rows_of(filtered_df) == [(2, "b"), (2, "c")]
    assert "PartitionFilters: [isnotnull(k" in get_executed_plan(filtered_df)


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    df = materialize(session.range(3))
    assert df.count() == 3 and all(str(tmp_path) in path for path in df.inputFiles())


def test_release_deletes_scratch_table_folder(spark):
    scratch_table = write_scratch_table(spark.range(3))
    scratch_table.release()
    assert not scratch_table.folder.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
