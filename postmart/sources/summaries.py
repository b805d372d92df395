"""Ingest run summaries, stored as one JSON object per run mapping channel handle to outcome."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart import schemas
from postmart.functions.paths import file_name
from postmart.functions.times import to_utc_timestamp_ntz
from postmart.relational.grouping import last_per_key
from postmart.relational.joins import lookup_join
from postmart.sources.strict_json import parse_document
from postmart.storage.files import FileTree, decode_content
from postmart.storage.folders import Folder

# Summary files are named scrape_summary_<YYYYMMDD>_<HHMMSS>_<run_id>.json, so names sort by time.
# Legacy file names omit the run ID.
_PREFIX, _SUFFIX = "scrape_summary_", ".json"

_OUTCOME_SCHEMA = "status string, total_messages bigint, total_images bigint"


def write_summaries(logs: FileTree, summary: DataFrame) -> None:
    """Write one file per run, regardless of size, named with the run's latest start time."""
    timestamp = F.date_format(
        to_utc_timestamp_ntz(F.max("last_started_at")), "yyyyMMdd_HHmmss"
    )
    file_path = F.concat(
        F.lit(logs.prefix + _PREFIX),
        F.concat_ws("_", timestamp, "run_id"),
        F.lit(_SUFFIX),
    )
    run_paths = summary.groupBy("run_id").agg(file_path.alias("file_path"))
    outcome = F.struct(
        "status",
        "reason",
        "total_messages",
        "total_images",
        F.col("error_count").alias("errors"),
        "dates_scraped",
    )
    entry_json = F.to_json(F.create_map("channel_handle", outcome))
    member = F.regexp_extract(entry_json, r"(?s)\{(.*)\}", 1)
    members = lookup_join(summary, run_paths, ["run_id"], "inner").withColumn(
        "member", member
    )
    logs.write_json(members, ["channel_handle"], "{}")


def read_summaries(logs: FileTree) -> DataFrame:
    """Read the summary files in ``logs`` as file_path and content."""
    summaries = logs.scan(lambda files: files.filter(_is_summary()))
    return decode_content(summaries).select("file_path", "content")


def read_summary_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the summary files in ``folder``, which must exist."""
    return read_summaries(FileTree(spark, Folder(spark, folder).require()))


def extract_run_id(path: Column | str) -> Column:
    """Extract the run ID from a summary file name. Return null for legacy names."""
    return F.regexp_extract(path, r"_[0-9]{8}_[0-9]{6}_(-?[0-9]+)\.json$", 1).try_cast(
        "bigint"
    )


def parse_summary_entries(files: DataFrame) -> DataFrame:
    """Parse files written by ``write_summaries`` into one row per run and channel handle."""
    entries = F.explode(F.from_json("content", schemas.RUN_SUMMARY))
    run_id = extract_run_id("file_path").alias("run_id")
    return (
        files.select(run_id, entries.alias("channel_handle", "outcome"))
        .select("run_id", "channel_handle", "outcome.*")
        .withColumnRenamed("errors", "error_count")
    )


def get_latest_totals(files: DataFrame) -> dict[str, int]:
    """Return the latest summary's message and image totals, or zeros if missing or unreadable."""
    latest = compute_run_totals(files).filter("is_latest").first()
    return {
        name: latest[name] if latest else 0
        for name in ("total_messages", "total_images")
    }


def compute_run_totals(files: DataFrame) -> DataFrame:
    """Total the successful and failed channels, messages and images per file, flagging the latest.

    Duplicate handles keep the last entry, and non-object entries are ignored. Missing or
    non-integer totals count as 0. A file that is not a JSON object is unreadable and yields zeros.
    """
    name = file_name("file_path")
    summaries = files.filter(_is_summary())

    # Entries are read as strings, and objects are detected by their opening brace. Prepend a space
    # to string values that start with a brace so they are not mistaken for objects.
    content = F.replace("content", F.lit('"{'), F.lit('" {'))
    entries = (
        summaries.select(
            "file_path", parse_document(content, "map<string, string>").alias("run")
        )
        .withColumn("readable", F.col("run").isNotNull())
        .select(
            "file_path",
            "readable",
            F.posexplode_outer("run").alias("place", "handle", "text"),
        )
    )
    is_object = F.col("text").startswith("{")
    outcomes = last_per_key(
        entries, ["file_path", "readable", "handle"], ["place"]
    ).withColumn("outcome", F.when(is_object, F.from_json("text", _OUTCOME_SCHEMA)))

    succeeded = F.col("outcome.status").eqNullSafe("success")
    latest_path = summaries.agg(
        F.max(F.struct(name, "file_path"))["file_path"]
    ).scalar()
    return (
        outcomes.groupBy("file_path", "readable")
        .agg(
            F.count_if(succeeded).alias("channels_ok"),
            F.count_if(is_object & ~succeeded).alias("channels_failed"),
            F.coalesce(F.sum("outcome.total_messages"), F.lit(0)).alias(
                "total_messages"
            ),
            F.coalesce(F.sum("outcome.total_images"), F.lit(0)).alias("total_images"),
        )
        .withColumn("is_latest", F.col("file_path") == latest_path)
    )


def _is_summary() -> Column:
    return file_name("file_path").startswith(_PREFIX) & F.col("file_path").endswith(
        _SUFFIX
    )
