"""Streaming jobs for lake files, raw messages and engagement readings.

Each micro-batch's partial results are merged into a table. The jobs avoid Spark's state store:
messages can arrive arbitrarily late, so the state would grow without bound.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postmart.operators.dimensions import (
    aggregate_channel_totals,
    build_channel_dimension_from_totals,
    merge_channel_totals,
)
from postmart.operators.engagement import merge_reading_states, to_engagement_states
from postmart.operators.staging import (
    clean_messages,
    find_rejected_messages,
    stage_messages,
)
from postmart.plans.ingest import load_entries, load_lake
from postmart.plans.warehouse import Warehouse
from postmart.relational.joins import prefilter_by_keys
from postmart.reports.activity import daily_activity, merge_daily_activity
from postmart.reports.search import SearchMatcher
from postmart.reports.terms import merge_monthly_term_counts, monthly_term_counts
from postmart.sources.lake import Lake, parse_file_entries
from postmart.storage.files import to_packed_files
from postmart.storage.scratch import cached
from postmart.storage.table import Table
from postmart.streaming.runner import for_each_batch


def poll_lake(lake: Lake, warehouse: Warehouse, as_of: datetime) -> DataStreamWriter:
    """Incrementally load newly delivered, rewritten or ingested lake data on each trigger.

    The rate source acts only as a timer, because Spark's file source never rereads a path.
    """

    def load_new_files(_: DataFrame, label: str) -> None:
        load_lake(warehouse, lake, as_of, label, only_new=True, by_arrival=True)

    ticks = (
        lake.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return for_each_batch(ticks, load_new_files)


def load_lake_files(
    files: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataStreamWriter:
    """Load a stream of packed lake files, keeping each message from its earliest file."""

    def load_batch(batch: DataFrame, label: str) -> None:
        load_entries(
            warehouse,
            parse_file_entries(to_packed_files(batch), by_arrival=True),
            as_of,
            label,
        )

    return for_each_batch(files, load_batch)


def split_staging(
    raw: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataStreamWriter:
    """Route messages to ``staged_messages``, or ``quarantine`` with the first rejection reason."""

    def route_batch(batch: DataFrame, label: str) -> None:
        staged = stage_messages(batch, warehouse.channel_types.read(), as_of)
        warehouse.staged_messages.append(staged, label)
        warehouse.quarantine.append(
            find_rejected_messages(batch, as_of, every_reason=False), label
        )

    return for_each_batch(raw, route_batch)


def track_daily_activity(
    raw: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataStreamWriter:
    """Incrementally update ``daily_activity``. Late messages count towards their event date."""

    def upsert_batch(batch: DataFrame, label: str) -> None:
        counts = daily_activity(clean_messages(batch, as_of))
        _merge_into(warehouse.daily_activity, counts, merge_daily_activity, label)

    return for_each_batch(raw, upsert_batch)


def track_channels(
    raw: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataStreamWriter:
    """Maintain ``live_channels``: the channel dimension plus each channel's latest message."""

    def merge_totals(totals: DataFrame) -> DataFrame:
        merged = merge_channel_totals(totals, F.max("latest").alias("latest"))
        return build_channel_dimension_from_totals(merged, as_of)

    def upsert_batch(batch: DataFrame, label: str) -> None:
        latest = F.max(F.struct("message_date", "message_id")).alias("latest")
        staged = stage_messages(batch, warehouse.channel_types.read(), as_of)
        _merge_into(
            warehouse.live_channels,
            aggregate_channel_totals(staged, latest),
            merge_totals,
            label,
        )

    return for_each_batch(raw, upsert_batch)


def track_terms(
    raw: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataStreamWriter:
    """Incrementally update ``monthly_terms`` so that term reports avoid rescanning message text."""

    def upsert_batch(batch: DataFrame, label: str) -> None:
        counts = monthly_term_counts(clean_messages(batch, as_of))
        _merge_into(warehouse.monthly_terms, counts, merge_monthly_term_counts, label)

    return for_each_batch(raw, upsert_batch)


def watch_searches(
    raw: DataFrame, warehouse: Warehouse, as_of: datetime, searches: SearchMatcher
) -> DataStreamWriter:
    """Append each matching (saved search, message) pair to ``search_matches``."""

    def append_matches(batch: DataFrame, label: str) -> None:
        warehouse.search_matches.append(
            searches.matches(clean_messages(batch, as_of)), label
        )

    return for_each_batch(raw, append_matches)


def track_engagement(fetched: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each message's first and last reading in ``latest_engagement``.

    ``seen_readings`` tracks processed fetch IDs, so redelivered readings are deduplicated however
    late they arrive. It is written last so that, if the stream stops before that write, the
    replayed batch still treats the same readings as new.
    """

    def upsert_batch(batch: DataFrame, label: str) -> None:
        seen = prefilter_by_keys(warehouse.seen_readings.read(), batch, ["fetch_id"])
        with cached(
            to_engagement_states(batch).join(seen, "fetch_id", "left_anti")
        ) as new_readings:
            states = new_readings.drop("fetch_id")
            _merge_into(
                warehouse.latest_engagement, states, merge_reading_states, label
            )
            warehouse.seen_readings.append(new_readings, label)

    return for_each_batch(fetched, upsert_batch)


def _merge_into(
    table: Table,
    partial_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    label: str,
) -> None:
    """Merge a batch's partial aggregates with the existing rows for their keys, then upsert."""
    with cached(partial_df):
        version = table.version()
        existing_df = table.matching(partial_df).select(partial_df.columns)
        table.upsert(merge_fn(partial_df.unionByName(existing_df)), label, version)
