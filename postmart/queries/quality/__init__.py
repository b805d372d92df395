"""Queries for data quality checks, invalid row audits and reconciliations."""

from pyspark.sql import DataFrame, SparkSession

from postmart.plans.marts import quarantine_rejects
from postmart.quality import audits, suites
from postmart.quality.checks import run_checks
from postmart.quality.verdict import validate_tables
from postmart.queries.snapshot import AS_OF, Snapshot
from postmart.sources.detection_csv import validate_csv_files, parse_csv_lines
from postmart.sources.images import build_image_inventory


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts for the 39 checks that gate the marts, and log the overall status."""
    report = validate_tables(
        suites.model_tests(AS_OF), Snapshot(spark, data_dir).models()
    )
    return (
        report.to_frame(spark)
        .drop("severity")
        .withColumnRenamed("table_name", "model_name")
    )


def detection_fact_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts for the stricter checks on the detection fact table."""
    results_df = run_checks(
        suites.detection_fact_tests(), Snapshot(spark, data_dir).models()
    )
    return results_df.drop("table_name", "severity")


def source_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts for the checks on the raw tables."""
    snapshot = Snapshot(spark, data_dir)
    tables = {name: snapshot[name] for name in ("raw_messages", "raw_detections")}
    return run_checks(suites.source_tests(AS_OF), tables).drop("severity")


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw messages rejected by staging. Return one row per message and violated rule."""
    warehouse = Snapshot(spark, data_dir).warehouse()
    quarantine_rejects(warehouse, AS_OF)
    return warehouse.quarantine.read().select(
        "row_id",
        "reason",
        "message_id",
        "channel_name",
        "message_date",
        "views",
        "seconds_ahead",
    )


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys that fail the marts' uniqueness checks."""
    checks = suites.model_tests(AS_OF) + suites.detection_fact_tests()
    return audits.find_duplicate_keys(checks, Snapshot(spark, data_dir).models())


def broken_reference_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with no match in the channel or date dimension."""
    return audits.find_broken_references(Snapshot(spark, data_dir).models())


def invalid_detection_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored detections with an invalid confidence or an unknown category."""
    return audits.find_invalid_detections(Snapshot(spark, data_dir)["raw_detections"])


def validate_detection_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each detection CSV file can be loaded, with the reason for any rejection."""
    lines_df = Snapshot(spark, data_dir)["detection_csv_lines"]
    return validate_csv_files(parse_csv_lines(lines_df)).drop("first_bad_line")


def lake_raw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw message table against the lake for each channel."""
    snapshot = Snapshot(spark, data_dir)
    return audits.reconcile_lake(snapshot.lake().entries(), snapshot["raw_messages"])


def image_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage gaps between photo messages, image files and detections for each channel."""
    snapshot = Snapshot(spark, data_dir)
    inventory_df = build_image_inventory(snapshot["image_files"])
    return audits.image_coverage(
        snapshot.messages(), inventory_df, snapshot["raw_detections"]
    )
