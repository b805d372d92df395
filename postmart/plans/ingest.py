"""Data lake jobs: ingestion, raw loading, the daily job that runs both, and compaction."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.errors import MissingInput
from postmart.functions.times import timestamp_literal
from postmart.operators import ingest
from postmart.operators.loading import find_records_to_insert, summarise_file_loads
from postmart.plans.parallel import run_concurrently
from postmart.plans.warehouse import Warehouse
from postmart.relational.joins import lookup_join
from postmart.sources.lake import RECORD_COLUMNS, Lake, find_bad_files
from postmart.sources.summaries import write_summaries
from postmart.storage.files import FileTree, decode_content
from postmart.storage.scratch import cached, materialize, scratch_scope
from postmart.storage.table import new_label

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Counts of dated messages, saved images and undated messages in a fetched batch."""

    total_messages: int
    total_images: int
    error_count: int


@dataclass(frozen=True)
class LoadReport:
    """Counts of files with records, inserted records, skipped records and bad files."""

    files: int
    inserted: int
    skipped: int
    errors: int


def ingest_messages(
    lake: Lake,
    fetched: DataFrame,
    label: str | None = None,
    day_files_in: str | None = None,
) -> IngestReport:
    """Merge fetched messages into the lake, preserving existing records.

    Only files for days with fetched messages are parsed. The list of days is bounded by the
    calendar, and passing it as a literal lets Spark prune the other files without opening them.

    New records are written as JSON Lines. If other tools read the lake by day and channel, set
    ``day_files_in`` to append to the daily files instead. New daily files go in that folder.
    """
    *totals, days = fetched.agg(*ingest.fetch_aggregates()).first()
    records = ingest.build_lake_records(fetched)
    version = lake.ingested.version()
    if day_files_in is None:
        lake.ingested.append(
            ingest.find_new_lake_records(records, lake.records(days)), label, version
        )
    else:
        _append_to_day_files(lake, records, days, day_files_in)
    report = IngestReport(*totals)
    log.info("ingest: %s", report)
    return report


@scratch_scope()
def _append_to_day_files(
    lake: Lake, shaped: DataFrame, days: list[str], folder: str
) -> None:
    """Append new records to the first valid file by path per day and channel, or create one."""
    group_cols = ["lake_day", "channel_name"]
    status = F.col("status")
    required_cols = ("file_path", "status", "origin", *ingest.LAKE_KEY)
    entries = materialize(lake.entries(days).select(*required_cols))
    new_records = ingest.find_new_lake_records(
        shaped, entries.filter(status == "loaded")
    )
    valid_entries = entries.filter((status != "error") & (F.col("origin") == "lake"))
    target_files = valid_entries.groupBy(*group_cols).agg(
        F.min("file_path").alias("existing")
    )
    new_path = F.concat(
        F.concat_ws("/", F.lit(folder or None), *group_cols), F.lit(".json")
    )
    record = F.struct(*shaped.drop(*group_cols, "attempt_id", "fetch_id").columns)
    new_json = materialize(
        lookup_join(new_records, target_files, group_cols, "left").select(
            F.coalesce("existing", new_path).alias("file_path"),
            F.to_json(record, {"ignoreNullFields": "false"}).alias("member"),
            "existing",
            "attempt_id",
            "fetch_id",
        )
    )
    updated_paths = (
        new_json.filter("existing IS NOT NULL").select("file_path").distinct()
    )
    files = lake.delivered.read(
        lambda df: lookup_join(df, updated_paths, ["file_path"], "left_semi")
    )
    elements = F.regexp_extract("content", r"(?s)\[\s*+(.*\S)?\s*\]", 1).alias("member")
    existing_json = (
        decode_content(files)
        .select("file_path", elements)
        .filter(F.col("member") != "")
    )
    merged_json = materialize(
        existing_json.unionByName(new_json, allowMissingColumns=True)
    )
    lake.delivered.write_json(
        merged_json, [F.asc_nulls_first("attempt_id"), "fetch_id"], "[]"
    )


def write_run_summaries(
    warehouse: Warehouse, attempts: DataFrame, fetched: DataFrame
) -> None:
    """Write one JSON file per ingest run into the warehouse's log folder."""
    logs = FileTree(warehouse.spark, warehouse.log_folder)
    write_summaries(logs, ingest.summarise_attempts(attempts, fetched))


def run_ingest(
    warehouse: Warehouse,
    lake: Lake,
    attempts: DataFrame,
    fetched: DataFrame,
    label: str | None = None,
) -> IngestReport:
    """Merge fetched messages into the lake and summarise the runs that fetched them."""
    report, _ = run_concurrently(
        warehouse.spark,
        lambda: ingest_messages(lake, fetched, label),
        lambda: write_run_summaries(warehouse, attempts, fetched),
    )
    return report


@scratch_scope()
def load_lake(
    warehouse: Warehouse,
    lake: Lake,
    as_of: datetime,
    label: str | None = None,
    since: datetime | None = None,
    only_new: bool = False,
    by_arrival: bool = False,
) -> LoadReport:
    """Atomically insert the lake records that are missing from the raw message table.

    Args:
        since: skip files written before this timestamp.
        only_new: read only files whose current modification time and size are not in ``load_log``.
            A record without an id is inserted only once, even if its file is rewritten.
        by_arrival: deduplicate messages across files by oldest file rather than by path order.

    Raises ``ConcurrentWrite`` and commits nothing if a concurrent load commits first.
    """
    if not lake.exists():
        raise MissingInput(f"there is no lake at {lake.root}")
    label = label or new_label()
    known_files = (
        warehouse.load_log.read() if only_new and warehouse.load_log.exists() else None
    )
    entries = lake.entries(since=since, known=known_files, by_arrival=by_arrival)
    load_entries(warehouse, entries, as_of, label, once=only_new)
    status = F.col("status")
    totals = warehouse.load_log.rows_of(label).agg(
        F.count_if(status == "loaded"),
        F.coalesce(F.sum("inserted"), F.lit(0)),
        F.coalesce(F.sum("skipped"), F.lit(0)),
        F.count_if(status == "error"),
    )
    report = LoadReport(*totals.first())
    log.info("load: %s", report)
    return report


def load_entries(
    warehouse: Warehouse,
    entries: DataFrame,
    as_of: datetime,
    label: str,
    once: bool = False,
) -> None:
    """Insert new records from the lake entries and record each file's result in ``load_log``.

    Bad files are logged with status ``error``. The JSON is parsed once for both writes.
    """
    raw = warehouse.raw_messages
    version, existing = raw.version(), raw.read()
    with cached(entries):
        if not raw.has_write(label):
            audit_cols = {"row_id": F.lit(None), "loaded_at": timestamp_literal(as_of)}
            raw.append(
                find_records_to_insert(entries, existing, once).withColumns(audit_cols),
                label,
                version,
            )
        else:
            # Files may have changed since this label was committed, so don't mark any as processed.
            entries = entries.withColumn("size_bytes", F.lit(None))
        warehouse.load_log.append(
            summarise_file_loads(entries, raw.rows_of(label)), label
        )


def run_daily(
    warehouse: Warehouse,
    lake: Lake,
    attempts: DataFrame,
    fetched: DataFrame,
    as_of: datetime,
    label: str | None = None,
    since: datetime | None = None,
) -> tuple[IngestReport, LoadReport]:
    """Run the daily job: ingest fetched messages, write run summaries and load the raw table.

    Failed channels and bad files are logged without failing the job. Only new and changed files
    are loaded. A rerun with the same ``label`` performs only the unfinished work.
    """
    ingest_report = run_ingest(warehouse, lake, attempts, fetched, label)
    return ingest_report, load_lake(warehouse, lake, as_of, label, since, only_new=True)


def read_lake(warehouse: Warehouse, lake: Lake) -> DataFrame:
    """Return flattened records from valid lake files, and list bad files in ``bad_lake_files``."""
    entries = materialize(lake.entries().select(*RECORD_COLUMNS, "status"))
    warehouse.bad_lake_files.replace(find_bad_files(entries))
    return entries.filter(F.col("status") == "loaded").drop("status")


def compact_lake(warehouse: Warehouse, lake: Lake) -> None:
    """Overwrite ``compacted_lake`` with all nested lake records, as Parquet partitioned by day.

    Unreadable files are listed in ``bad_lake_files``.
    """
    with cached(lake.entries(nested=True).drop("load_order")) as entries:
        warehouse.compacted_lake.replace(entries.filter(F.col("status") == "loaded"))
        warehouse.bad_lake_files.replace(find_bad_files(entries))
