"""The JSON data lake of message records.

The lake has two parts. Delivered files are stored at ``<root>/.../<day>/<channel>.json`` and
contain one JSON array each. Ingested records are stored at ``<root>/_ingested/.../lake_day=<day>/``
as JSON Lines sorted by channel, so high-volume days are written in parallel and low-volume
channels do not create small files. Files are identified by their path relative to the root.
"""

import json
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart import schemas
from postmart.functions.paths import file_stem, parent_folder
from postmart.functions.times import timestamp_literal, parse_iso
from postmart.relational.joins import lookup_join
from postmart.relational.sizes import repartition_if_small
from postmart.sources.strict_json import parse_document
from postmart.storage.files import (
    FILE_STATE_COLUMNS,
    FileTree,
    decode_content,
    to_packed_files,
)
from postmart.storage.folders import Folder, source_path
from postmart.storage.scratch import materialize
from postmart.storage.table import Table

_INGESTED = "_ingested"

# Text fields are read as variants, because a string column would accept any JSON value.
_RECORD_FIELDS = """
    message_id: bigint, date: string, text: variant, views: int, forwards: int,
    reply_to_msg_id: bigint, from_id: variant,
    media: struct<has_photo: boolean, local_path: variant, type: variant>,
    _raw_channel: variant, _scraped_at: string"""

# Columns of a flattened record, excluding load control columns.
RECORD_COLUMNS = (
    "file_path",
    "record_position",
    "message_id",
    "channel_name",
    "message_date",
    "message_text",
    "views",
    "forwards",
    "reply_to_msg_id",
    "from_id",
    "has_photo",
    "media_type",
    "image_local_path",
    "raw_channel",
    "scraped_at",
)


def parse_file_entries(
    files: DataFrame, by_arrival: bool = False, nested: bool = False
) -> DataFrame:
    """Parse ``.json`` files into one row per record, plus a placeholder per empty or invalid file.

    A file is valid if it is an array of objects whose known fields all match the schema.
    ``status`` is loaded, empty or error; the record columns are null for the last two.

    Args:
        files: rows returned by ``FileTree.read``.
        by_arrival: make ``load_order`` sort by file modification time before path.
        nested: keep media and entities nested instead of flattening to the raw table's columns.
            Entities are parsed only in this mode, and a type mismatch in them does not
            invalidate the file.
    """
    fields = _RECORD_FIELDS + (", entities: variant" if nested else "")
    parsed_records = parse_document(F.col("content"), f"array<struct<{fields}>>")
    typed_records = F.transform(
        parsed_records, lambda record: _cast_record(record, nested)
    )

    records = F.col("records")
    is_valid = F.coalesce(F.forall(records, _is_valid_record), F.lit(False))
    status = (
        F.when(~is_valid, "error")
        .when(F.size(records) == 0, "empty")
        .otherwise("loaded")
    )
    arrival_time = F.unix_micros("modified_at") if by_arrival else F.lit(0)
    load_order = _load_order(
        F.lit(""), arrival_time, F.col("file_path"), F.col("record_position")
    )
    entries = (
        decode_content(
            repartition_if_small(
                files.filter(F.col("file_path").endswith(".json")), "file_path"
            )
        )
        .select(*FILE_STATE_COLUMNS, typed_records.alias("records"))
        .withColumns(
            {
                "lake_day": parent_folder("file_path"),
                "channel_name": file_stem("file_path"),
                "status": status,
            }
        )
        .select(
            "*",
            F.posexplode_outer(F.when(is_valid, records)).alias(
                "record_position", "record"
            ),
        )
        .select(
            *FILE_STATE_COLUMNS,
            "record_position",
            "lake_day",
            "channel_name",
            "status",
            "record.*",
            F.lit("lake").alias("origin"),
            load_order.alias("load_order"),
        )
        .drop("date", "_scraped_at", "well_typed")
    )
    return entries if nested else _flatten(entries)


def filter_records(entries: DataFrame) -> DataFrame:
    """Drop the placeholder entries for empty or invalid files."""
    return entries.filter(
        F.col("record_position").isNotNull() | (F.col("origin") == "fetched")
    )


def find_bad_files(entries: DataFrame) -> DataFrame:
    """Return the paths of files that failed parsing or validation."""
    return entries.filter(F.col("status") == "error").select("file_path")


class Lake:
    """The data lake stored at ``root``.

    If the delivered files have been packed into a table of file_path, modified_at and
    content, pass it as ``files``. New and rewritten files are still stored under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, files: DataFrame | None = None):
        self.spark = spark
        self.root = str(root)
        packed = None if files is None else to_packed_files(files)
        self.delivered = FileTree(spark, self.root, packed, skipped=[_INGESTED])
        self.ingested = Table(
            spark,
            f"{root}/{_INGESTED}",
            schemas.LAKE_RECORDS,
            partition_by="lake_day",
            sort_by=["channel_name", "attempt_id", "fetch_id"],
            file_format="json",
            options={"ignoreNullFields": "false"},
        )

    def exists(self) -> bool:
        return (
            self.delivered.packed is not None or Folder(self.spark, self.root).exists()
        )

    def entries(
        self,
        days: Collection[str] | None = None,
        channel: str | None = None,
        since: datetime | None = None,
        nested: bool = False,
        known: DataFrame | None = None,
        by_arrival: bool = False,
    ) -> DataFrame:
        """Read lake entries in the ``parse_file_entries`` format, with optional filters.

        Files can be filtered by day, channel and modification time (``since``). Files listed in
        ``known`` with the same modification time and size are skipped. Excluded files are never
        opened. ``origin`` is lake for delivered records and fetched for ingested ones.
        ``load_order`` sorts delivered records first, by path and position, then ingested records
        in fetch order.
        """

        def apply_filters(
            df: DataFrame, day: Column, channel_name: Column, mtime_column: str
        ) -> DataFrame:
            if days is not None:
                requested_days = F.from_json(
                    F.lit(json.dumps(list(days))), "array<string>"
                )
                df = df.filter(F.array_contains(requested_days, day))
            if channel is not None:
                df = df.filter(channel_name == channel)
            return (
                df
                if since is None
                else df.filter(F.col(mtime_column) >= timestamp_literal(since))
            )

        def select_files(files: DataFrame) -> DataFrame:
            # Modification times from a scan and a listing only match to millisecond precision.
            path = F.col("file_path")
            mtime = F.unix_millis("modified_at").alias("modified_at")
            file_state = F.struct(path, mtime, "size_bytes").alias("state")
            files = files.filter(path.endswith(".json"))
            files = apply_filters(
                files, parent_folder(path), file_stem(path), "modified_at"
            )
            if known is None:
                return files
            # The set of known files grows with every load, so use a sort-merge join, not a broadcast.
            loaded = known.select(file_state).hint("merge")
            changed = materialize(
                files.select(file_state).join(loaded, "state", "left_anti")
            )
            return lookup_join(
                files.select("*", file_state), changed, ["state"], "left_semi"
            ).drop("state")

        needs_mtime = known is not None or since is not None or by_arrival
        read_files = self.delivered.read if needs_mtime else self.delivered.scan
        delivered = parse_file_entries(read_files(select_files), by_arrival, nested)
        if not self.ingested.writes():
            return delivered
        stored_records = apply_filters(
            self.ingested.history(),
            F.col("lake_day"),
            F.col("channel_name"),
            "_metadata.file_modification_time",
        )
        if known is not None:
            # Ingest writes are immutable and loaded in full, so matching on the write ID is enough.
            write_id = F.regexp_extract("file_path", f"^{_INGESTED}/write=([^/]+)", 1)
            loaded_writes = (
                known.filter("size_bytes IS NOT NULL")
                .agg(F.collect_set(write_id))
                .first()[0]
            )
            stored_records = stored_records.filter(~F.col("write").isin(loaded_writes))
        ingested = _to_ingested_entries(stored_records)
        return delivered.unionByName(ingested if nested else _flatten(ingested))

    def records(
        self, days: Collection[str] | None = None, channel: str | None = None
    ) -> DataFrame:
        """Return ``entries`` without the placeholders for empty or invalid files."""
        return filter_records(self.entries(days, channel))


def _to_ingested_entries(stored_records: DataFrame) -> DataFrame:
    load_order = _load_order(
        F.col("write"), F.col("attempt_id"), F.lit(""), F.col("fetch_id")
    )
    # Duplicates of a fetched record differ only in scan position, so use it as the tiebreaker.
    load_order = load_order.withField("copy", F.monotonically_increasing_id())
    return stored_records.select(
        "lake_day",
        "channel_name",
        "message_id",
        "text",
        "views",
        "forwards",
        "reply_to_msg_id",
        "from_id",
        "media",
        "entities",
        parse_iso(F.col("date")).alias("message_date"),
        F.col("_raw_channel").alias("raw_channel"),
        parse_iso(F.col("_scraped_at")).alias("scraped_at"),
        F.substring_index(source_path(), "/", -4).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.lit(None).cast("int").alias("record_position"),
        F.lit("loaded").alias("status"),
        F.lit("fetched").alias("origin"),
        load_order.alias("load_order"),
    )


def _flatten(entries: DataFrame) -> DataFrame:
    return entries.withColumns(
        {
            "message_text": F.coalesce("text", F.lit("")),
            "has_photo": F.coalesce("media.has_photo", F.lit(False)),
            "media_type": F.col("media.type"),
            "image_local_path": F.col("media.local_path"),
        }
    ).drop("text", "media", "entities")


def _load_order(
    write_id: Column, sequence: Column, path: Column, position: Column
) -> Column:
    return F.struct(
        write_id.alias("volume"),
        sequence.cast("bigint").alias("turn"),
        path.alias("path"),
        position.cast("bigint").alias("position"),
        F.lit(0).cast("bigint").alias("copy"),
    )


def _cast_record(record: Column, with_entities: bool) -> Column:
    """Cast a record's string and timestamp fields, including those ``_is_valid_record`` needs."""
    media = record["media"]
    text_fields = [record["text"], record["from_id"], record["_raw_channel"]]
    variant_types = F.array(
        *map(F.schema_of_variant, [*text_fields, media["local_path"], media["type"]])
    )
    has_valid_types = F.forall(
        variant_types, lambda dtype: dtype.isNull() | dtype.isin("STRING", "VOID")
    )
    entities = [record["entities"].try_cast(schemas.ENTITIES).alias("entities")]
    return F.struct(
        *[record[name].alias(name) for name in ("message_id", "views", "forwards")],
        *[
            record[name].alias(name)
            for name in ("reply_to_msg_id", "date", "_scraped_at")
        ],
        parse_iso(record["date"]).alias("message_date"),
        parse_iso(record["_scraped_at"]).alias("scraped_at"),
        record["text"].cast("string").alias("text"),
        record["from_id"].cast("string").alias("from_id"),
        record["_raw_channel"].cast("string").alias("raw_channel"),
        media.cast(schemas.MEDIA).alias("media"),
        (record.isNotNull() & has_valid_types).alias("well_typed"),
        *(entities if with_entities else []),
    )


def _is_valid_record(record: Column) -> Column:
    return (
        record["well_typed"]
        & (record["date"].isNull() | record["message_date"].isNotNull())
        & (record["_scraped_at"].isNull() | record["scraped_at"].isNotNull())
    )
