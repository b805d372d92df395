"""Insert-if-absent loading of lake records into the raw message table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.relational.joins import lookup_join, prefilter_by_keys
from postmart.storage.files import FILE_STATE_COLUMNS
from postmart.storage.scratch import materialize

MESSAGE_KEY = ("channel_name", "message_id")


def find_first_new_entries(entries: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``load_order`` of the first record for each key not in ``existing``.

    Only keys are shuffled, and existing keys are prefiltered to those that may match an entry.
    """
    key_columns = list(MESSAGE_KEY)
    keyed = entries.filter(F.col("message_id").isNotNull())
    existing_keys = prefilter_by_keys(
        existing.select(*key_columns), keyed, key_columns
    ).distinct()
    first_entries = keyed.groupBy(*key_columns).agg(
        F.min("load_order").alias("load_order")
    )
    return first_entries.join(existing_keys, key_columns, "left_anti").select(
        "load_order"
    )


def find_records_to_insert(
    entries: DataFrame, existing: DataFrame, idempotent: bool = False
) -> DataFrame:
    """Return the lake records selected by ``find_first_new_entries``, plus all with a null id.

    With ``idempotent``, skip null-id records whose file and position are already loaded.
    ``entries`` is read more than once, so it should be cached or materialized.
    """
    first_new = materialize(find_first_new_entries(entries, existing))
    id_is_null = F.col("message_id").isNull()
    unkeyed = entries.filter((F.col("status") == "loaded") & id_is_null)
    if idempotent:
        join_keys = ["file_path", "record_position"]
        unkeyed = unkeyed.join(
            existing.filter(id_is_null).select(*join_keys).distinct(),
            join_keys,
            "left_anti",
        )
    candidates = prefilter_by_keys(entries, first_new, ["load_order"])
    return lookup_join(candidates, first_new, ["load_order"], "left_semi").unionByName(
        unkeyed
    )


def summarise_file_loads(entries: DataFrame, inserted: DataFrame) -> DataFrame:
    """Return each lake file's state, status and counts of inserted and skipped records."""
    record_counts = entries.groupBy(*FILE_STATE_COLUMNS, "status").agg(
        F.count_if(F.col("status") == "loaded").alias("record_count")
    )
    insert_counts = inserted.groupBy("file_path").agg(F.count("*").alias("inserted"))
    return (
        record_counts.join(insert_counts, "file_path", "left")
        .fillna({"inserted": 0})
        .withColumn("skipped", F.col("record_count") - F.col("inserted"))
    )
