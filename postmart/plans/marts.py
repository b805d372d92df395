"""Jobs that build and validate the staging layer and the star schema."""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart import schemas
from postmart.errors import InvalidParameter
from postmart.functions.text import clean_label
from postmart.operators.dimensions import build_channel_dimension, build_date_dimension
from postmart.operators.facts import build_detection_fact, build_message_fact
from postmart.operators.staging import (
    clean_messages,
    find_rejected_messages,
    stage_messages,
    build_staging_sql,
)
from postmart.plans.parallel import run_concurrently
from postmart.plans.warehouse import Warehouse
from postmart.quality.suites import channel_list_tests, model_tests
from postmart.quality.verdict import ValidationReport, validate_tables
from postmart.reports.prices import extract_offers
from postmart.storage.folders import Folder
from postmart.storage.scratch import materialize

STAGING_VIEW = "stg_messages"

# Mart tables in dependency order.
MARTS = ("dim_channels", "dim_dates", "fct_messages", "fct_image_detections")

RAW_TABLES = ("channel_types", "raw_messages", "raw_detections")


@dataclass(frozen=True)
class RefreshReport:
    """Row counts per model and data test results for a refresh."""

    row_counts: Mapping[str, int]
    verdict: ValidationReport

    SCHEMA = """
        model_name string, stored_as string, row_count bigint, tests_run bigint,
        tests_failed bigint, run_status string"""

    def per_model(self) -> list[dict]:
        return [
            {
                "model_name": model,
                "stored_as": "view" if model == STAGING_VIEW else "table",
                "row_count": row_count,
                "tests_run": sum(
                    test.table_name == model for test in self.verdict.results
                ),
                "tests_failed": sum(
                    test.table_name == model for test in self.verdict.failed
                ),
                "run_status": self.verdict.status,
            }
            for model, row_count in self.row_counts.items()
        ]


class Models(Mapping[str, DataFrame]):
    """Mapping of model name to DataFrame for the staging view and the marts.

    A mart is read from storage if it has been built, and derived from its inputs otherwise.
    Staging is always derived.
    """

    def __init__(self, warehouse: Warehouse, as_of: datetime):
        self.warehouse = warehouse
        self.as_of = as_of

    def __getitem__(self, name: str) -> DataFrame:
        if name == STAGING_VIEW:
            raw = self.warehouse.raw_messages.read()
            types = self.warehouse.channel_types.read()
            return stage_messages(raw, types, self.as_of)
        if name not in MARTS:
            raise KeyError(name)
        table = getattr(self.warehouse, name)
        return table.read() if table.exists() else self.derive(name)

    def __iter__(self) -> Iterator[str]:
        return iter((STAGING_VIEW, *MARTS))

    def __len__(self) -> int:
        return 1 + len(MARTS)

    def derive(self, name: str) -> DataFrame:
        """Compute a mart from the raw tables and its upstream marts."""
        if name == "dim_channels":
            return build_channel_dimension(self[STAGING_VIEW], self.as_of)
        if name == "dim_dates":
            return build_date_dimension(self._messages(), self.as_of)
        if name == "fct_messages":
            return build_message_fact(self._messages(), self["dim_channels"])
        if name == "fct_image_detections":
            detections = self.warehouse.raw_detections.read()
            return build_detection_fact(
                detections, self["dim_channels"], self["fct_messages"]
            )
        raise InvalidParameter(
            f"there is no mart {name!r}; choose from {', '.join(MARTS)}"
        )

    def for_visual_content(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the message fact, the channel dimension and the detection fact.

        If neither fact table exists, the columns both need are materialized once and reused.
        """
        facts = self["fct_messages"]
        channels = self["dim_channels"]
        warehouse = self.warehouse
        if warehouse.fct_messages.exists() or warehouse.fct_image_detections.exists():
            return facts, channels, self["fct_image_detections"]
        required_cols = ("date_key", "view_count", "forward_count", "has_image")
        facts = materialize(facts.select("channel_key", "message_id", *required_cols))
        return (
            facts,
            channels,
            build_detection_fact(warehouse.raw_detections.read(), channels, facts),
        )

    def _messages(self) -> DataFrame:
        return clean_messages(self.warehouse.raw_messages.read(), self.as_of)


def create_staging_view(warehouse: Warehouse, as_of: datetime) -> None:
    """Create the temporary view ``stg_messages``, which reflects later loads by any job."""
    raw, types = (
        f"({table.sql()})"
        for table in (warehouse.raw_messages, warehouse.channel_types)
    )
    query = build_staging_sql(raw, types, as_of)
    warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {STAGING_VIEW} AS {query}")


def publish(warehouse: Warehouse, database: str, as_of: datetime | None = None) -> None:
    """Register the raw tables, staging and the marts as catalog views visible to all sessions.

    The views reflect later loads and rebuilds by any job. They store no data, so if the catalog
    is not persistent, republishing after a restart requires no rebuild.
    Without ``as_of``, staging uses the current timestamp at query time.
    """
    if not database.isidentifier():
        raise InvalidParameter(f"{database!r} is no name for a database")
    views = {name: getattr(warehouse, name).sql() for name in (*RAW_TABLES, *MARTS)}
    views[STAGING_VIEW] = build_staging_sql(
        f"{database}.raw_messages", f"{database}.channel_types", as_of
    )
    location = f"{warehouse.root}/catalog".replace("'", "\\'")
    warehouse.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'"
    )
    for name, query in views.items():
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")


def rebuild_mart(warehouse: Warehouse, name: str, as_of: datetime) -> None:
    """Rebuild one mart. Upstream marts are read as stored, and no other mart is modified."""
    df = Models(warehouse, as_of).derive(name)
    getattr(warehouse, name).replace(df)


def rebuild_message_marts(warehouse: Warehouse, as_of: datetime) -> None:
    """Rebuild the channel dimension, then the downstream date dimension and message fact."""
    rebuild_mart(warehouse, "dim_channels", as_of)
    # Take the date range from the rebuilt channel dimension to avoid rescanning the messages.
    bounds = F.explode(F.array("first_post_date", "last_post_date")).alias(
        "message_date_day"
    )
    dim_dates = build_date_dimension(
        warehouse.dim_channels.read().select(bounds), as_of
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.dim_dates.replace(dim_dates),
        lambda: rebuild_mart(warehouse, "fct_messages", as_of),
    )


def rebuild_offer_fact(warehouse: Warehouse, as_of: datetime) -> None:
    """Overwrite ``fct_product_offers`` with the priced offers extracted from all valid messages."""
    messages = clean_messages(warehouse.raw_messages.read(), as_of)
    warehouse.fct_product_offers.replace(extract_offers(messages))


def validate_models(
    models: Models, model_names: Collection[str], severity: str
) -> ValidationReport:
    """Run the data tests declared for the named models at the given severity."""
    checks = [
        check for check in model_tests(models.as_of) if check.table in model_names
    ]
    return validate_tables(checks, models, severity)


def refresh_marts(
    warehouse: Warehouse, as_of: datetime, severity: str = "error"
) -> RefreshReport:
    """Rebuild all marts from the raw tables and validate the output.

    Test failures do not roll back the writes. They are recorded in the report's ``verdict``;
    call its ``enforce`` method to raise on them.
    """
    run_concurrently(
        warehouse.spark,
        lambda: create_staging_view(warehouse, as_of),
        lambda: rebuild_message_marts(warehouse, as_of),
    )
    rebuild_mart(warehouse, "fct_image_detections", as_of)
    models = Models(warehouse, as_of)
    row_counts, validation = run_concurrently(
        warehouse.spark,
        lambda: count_rows(models),
        lambda: validate_models(models, list(models), severity),
    )
    return RefreshReport(row_counts, validation)


def set_channel_types(warehouse: Warehouse, path: str) -> None:
    """Overwrite ``channel_types`` from a CSV with a header row, provided it passes validation."""
    reader = warehouse.spark.read.schema(schemas.CHANNEL_TYPES)
    channel_types = reader.csv(
        Folder(warehouse.spark, path).require(), header=True, mode="FAILFAST"
    )
    channel_types = channel_types.withColumn(
        "channel_name", clean_label("channel_name")
    )
    validate_tables(channel_list_tests(), {"channel_types": channel_types}).enforce()
    warehouse.channel_types.replace(channel_types)


def quarantine_rejects(warehouse: Warehouse, as_of: datetime) -> None:
    """Overwrite ``quarantine`` with the raw messages staging rejects, one row per violated rule."""
    warehouse.quarantine.replace(
        find_rejected_messages(warehouse.raw_messages.read(), as_of)
    )


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each table in a single query, so that the scans run in parallel."""
    count_dfs = [df.agg(F.lit(name), F.count("*")) for name, df in tables.items()]
    row_counts = dict(reduce(DataFrame.union, count_dfs).collect())
    return {name: row_counts[name] for name in tables}
