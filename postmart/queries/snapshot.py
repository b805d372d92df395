"""Access to a point-in-time snapshot of the input tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from postmart import schemas
from postmart.operators.staging import clean_detections, clean_messages, stage_messages
from postmart.plans.marts import Models, rebuild_mart
from postmart.plans.warehouse import Warehouse
from postmart.sources.lake import Lake
from postmart.storage.scratch import create_scratch_folder

# Fixed timestamp that snapshot jobs use as the current time.
AS_OF = datetime(2025, 7, 1, tzinfo=timezone.utc)

TABLES = {
    "raw_messages": schemas.RAW_MESSAGES,
    "scrape_attempts": schemas.SCRAPE_ATTEMPTS,
    "fetched_messages": schemas.FETCHED_MESSAGES,
    "lake_files": schemas.LAKE_FILES,
    "summary_files": schemas.SUMMARY_FILES,
    "image_files": schemas.IMAGE_FILES,
    "detector_results": schemas.DETECTOR_RESULTS,
    "detection_csv_lines": schemas.DETECTION_CSV_LINES,
    "raw_detections": schemas.RAW_DETECTIONS,
    "channel_types": schemas.CHANNEL_TYPES,
    "report_requests": schemas.REPORT_REQUESTS,
}


class Snapshot:
    """Reads input tables from ``<data_dir>/<name>.parquet`` and gives jobs scratch storage."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self._path(name))

    def messages(self) -> DataFrame:
        """Return the valid, cleaned messages without their channel type."""
        return clean_messages(self["raw_messages"], AS_OF)

    def staged(self) -> DataFrame:
        """Return the staging model."""
        return stage_messages(self["raw_messages"], self["channel_types"], AS_OF)

    def detections(self) -> DataFrame:
        """Return the valid, cleaned detections."""
        return clean_detections(self["raw_detections"])

    def lake(self) -> Lake:
        """Create a lake that reads the snapshot's files and writes new data to a scratch folder."""
        return Lake(
            self.spark, create_scratch_folder(self.spark).path, files=self["lake_files"]
        )

    def warehouse(self, *marts: str) -> Warehouse:
        """Create a scratch warehouse seeded with the snapshot's raw tables and build ``marts``."""
        raw_tables = ("raw_messages", "raw_detections", "channel_types")
        seed_paths = {name: self._path(name) for name in raw_tables}
        warehouse = Warehouse(
            self.spark, create_scratch_folder(self.spark).path, seed_paths
        )
        for name in marts:
            rebuild_mart(warehouse, name, AS_OF)
        return warehouse

    def empty_warehouse(self) -> Warehouse:
        """Create an empty scratch warehouse."""
        return Warehouse(self.spark, create_scratch_folder(self.spark).path)

    def models(self) -> Models:
        """Return all five models, materializing only the small channel dimension others read."""
        return Models(self.warehouse("dim_channels"), AS_OF)

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
