"""Command-line interface. Run ``python -m postmart <command> --help`` for a command's options."""

import argparse
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from postmart import schemas
from postmart.errors import WarehouseError
from postmart.plans import detections, incremental, ingest, marts
from postmart.plans.warehouse import Warehouse
from postmart.plans.weekly import WeeklyRun
from postmart.quality import suites
from postmart.quality.checks import SEVERITIES
from postmart.quality.verdict import validate_tables
from postmart.queries.catalog import QUERIES
from postmart.reports import activity, prices, search, terms, visual
from postmart.reports.parameters import ACTIVITY_DAYS, SEARCH_LIMIT, TERM_LIMIT
from postmart.session import build_session
from postmart.sources.lake import Lake
from postmart.sources.summaries import (
    get_latest_totals,
    read_summary_folder,
    compute_run_totals,
)
from postmart.storage.folders import Folder, watch_files
from postmart.storage.table import new_label
from postmart.streaming import images, messages
from postmart.streaming.runner import run_available_now, read_parquet_stream

# Input schema and job for each stream that reads Parquet files from a landing directory.
_STREAMS = {
    "staging": (schemas.RAW_MESSAGES, messages.split_staging),
    "daily-activity": (schemas.RAW_MESSAGES, messages.track_daily_activity),
    "channels": (schemas.RAW_MESSAGES, messages.track_channels),
    "terms": (schemas.RAW_MESSAGES, messages.track_terms),
    "detections": (schemas.DETECTOR_RESULTS, images.merge_results),
}

_OPTIONS = {
    "--warehouse": dict(required=True, help="the warehouse's root folder"),
    "--lake": dict(required=True, help="the lake's root folder"),
    "--fetched": dict(required=True, help="Parquet table of fetched messages"),
    "--attempts": dict(required=True, help="Parquet table of scrape attempts"),
    "--results": dict(
        required=True, help="Parquet table of an outside detector's results"
    ),
    "--images": dict(required=True, help="the image folder"),
    "--logs": dict(required=True, help="the folder of stored run summaries"),
    "--csv": dict(required=True, help="a CSV file with header, or a folder of them"),
    "--checkpoint": dict(required=True, help="where the stream keeps its progress"),
    "--landing": dict(required=True, help="the folder in which Parquet files arrive"),
    "--detector": dict(
        required=True, type=pkgutil.resolve_name, help="module:name of a Detector"
    ),
    "--only-new": dict(
        action="store_true", help="skip the images that have stored detections"
    ),
    "--severity": dict(
        choices=SEVERITIES, default="error", help="what failing tests count as"
    ),
    "--run-id": dict(
        help="names the run; give the same id again to resume it after a stop"
    ),
    "--since": dict(
        type=datetime.fromisoformat, help="skip lake files written before this moment"
    ),
    "--database": dict(default="postmart", help="the catalog database to publish in"),
    "--channel": dict(help="only this channel, case ignored"),
    "--limit": dict(type=int, help="how many rows to report"),
    "--days": dict(
        type=int, default=ACTIVITY_DAYS.default, help="how many recent days to list"
    ),
    "stream": dict(choices=_STREAMS),
    "suite": dict(choices=("models", "detections", "sources")),
    "mart": dict(choices=marts.MARTS),
    "text": dict(help="what to look for; %% and _ are wildcards"),
    "name": dict(
        choices=sorted(QUERIES), metavar="name", help="see the queries command"
    ),
    "data_dir": dict(help="a folder with one Parquet table per input"),
}


def _command(*options: str) -> Callable:
    """Register a ``Commands`` method as a subcommand with the given options."""

    def decorator(method: Callable) -> Callable:
        method.options = options
        return method

    return decorator


class Commands:
    """One handler method per subcommand. Return values are printed or written to ``--output``."""

    def __init__(self, args: argparse.Namespace):
        self.args = args
        self.as_of = args.as_of

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session("postmart")

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @cached_property
    def models(self) -> marts.Models:
        return marts.Models(self.warehouse, self.as_of)

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self.args.lake)

    @cached_property
    def fetched(self) -> DataFrame:
        return self._parquet(self.args.fetched, schemas.FETCHED_MESSAGES)

    @cached_property
    def attempts(self) -> DataFrame:
        return self._parquet(self.args.attempts, schemas.SCRAPE_ATTEMPTS)

    @_command(
        "--warehouse",
        "--lake",
        "--attempts",
        "--fetched",
        "--images",
        "--detector",
        "--severity",
        "--run-id",
    )
    def weekly(self):
        """Ingest, load, build and test the marts, score all images, build the detection fact."""
        return WeeklyRun(
            warehouse=self.warehouse,
            lake=self.lake,
            attempts=self.attempts,
            fetched=self.fetched,
            images=self.args.images,
            detector=self.args.detector,
            as_of=self.as_of,
            severity=self.args.severity,
            run_id=self.args.run_id or new_label(),
        ).run()

    @_command("--warehouse", "--lake", "--attempts", "--fetched", "--run-id", "--since")
    def daily(self):
        """Merge fetched messages into the lake, then load its new and changed files."""
        inputs = (self.warehouse, self.lake, self.attempts, self.fetched)
        return ingest.run_daily(*inputs, self.as_of, self.args.run_id, self.args.since)

    @_command("--warehouse", "--lake", "--run-id", "--since")
    def load(self):
        """Insert lake messages that are missing from the raw message table."""
        args = self.args
        return ingest.load_lake(
            self.warehouse, self.lake, self.as_of, args.run_id, args.since
        )

    @_command("--warehouse", "--lake", "--checkpoint")
    def load_new_files(self):
        """Load the lake files that are new or have changed since they were last loaded."""
        self._drain(messages.poll_lake(self.lake, self.warehouse, self.as_of))

    @_command("--warehouse", "--lake")
    def compact(self):
        """Compact the lake into one Parquet table partitioned by day."""
        ingest.compact_lake(self.warehouse, self.lake)

    @_command("--warehouse", "--csv")
    def set_channel_types(self):
        """Replace the list of known channels with a CSV of channel_name and channel_type."""
        marts.set_channel_types(self.warehouse, self.args.csv)

    @_command("--warehouse", "--fetched")
    def refresh_counts(self):
        """Update stored view and forward counts from newer scrapes."""
        return {
            "changed": incremental.refresh_engagement(
                self.warehouse, self.fetched
            ).count()
        }

    @_command("--warehouse", "--severity")
    def refresh(self):
        """Rebuild all marts from the raw tables and test them."""
        report = marts.refresh_marts(self.warehouse, self.as_of, self.args.severity)
        report.verdict.enforce()
        return report.row_counts

    @_command("suite", "--warehouse", "--severity")
    def test(self):
        """Run one suite of data tests against the current tables."""
        warehouse = self.warehouse
        raw = {
            name: getattr(warehouse, name).read()
            for name in ("raw_messages", "raw_detections")
        }
        checks, tables = {
            "models": (suites.model_tests(self.as_of), self.models),
            "detections": (suites.detection_fact_tests(), self.models),
            "sources": (suites.source_tests(self.as_of), raw),
        }[self.args.suite]
        validation_result = validate_tables(checks, tables, self.args.severity)
        validation_result.enforce()
        return f"{len(validation_result.failed)} of {len(checks)} tests have failures"

    @_command("mart", "--warehouse")
    def rebuild(self):
        """Rebuild one mart without refreshing its upstream tables."""
        marts.rebuild_mart(self.warehouse, self.args.mart, self.as_of)

    @_command("--warehouse", "--database")
    def publish(self):
        """Register the raw tables, staging and the marts under persistent names in the catalog."""
        marts.publish(self.warehouse, self.args.database)

    @_command("--warehouse")
    def prices(self):
        """Rebuild the product offers fact table and report each product's price range."""
        marts.rebuild_offer_fact(self.warehouse, self.as_of)
        return prices.compute_price_ranges(self.warehouse.fct_product_offers.read())

    @_command("--warehouse", "--images", "--detector", "--only-new", "--run-id")
    def detect(self):
        """Score the images in the image directory and store the detections."""
        job = (
            detections.score_new_images
            if self.args.only_new
            else detections.detect_images
        )
        args = self.args
        return job(self.warehouse, args.images, args.detector, self.as_of, args.run_id)

    @_command("--warehouse", "--images", "--detector", "--checkpoint")
    def detect_new_files(self):
        """Score the image files that have landed since the checkpoint."""
        files = watch_files(self.spark, self.args.images)
        self._drain(
            images.score_image_files(
                files, self.warehouse, self.as_of, self.args.detector
            )
        )

    @_command("--warehouse", "--csv")
    def load_detections(self):
        """Replace the stored detections with a CSV export."""
        return detections.load_csv(self.warehouse, self.args.csv, self.as_of)

    @_command("--warehouse", "--results")
    def upsert_detections(self):
        """Upsert an external detector's results into the stored detections."""
        results = self._parquet(self.args.results, schemas.DETECTOR_RESULTS)
        detections.upsert_results(self.warehouse, results, self.as_of)

    @_command("stream", "--warehouse", "--landing", "--checkpoint")
    def catch_up(self):
        """Update a live table from the files that have landed since the checkpoint."""
        schema, job = _STREAMS[self.args.stream]
        stream_df = read_parquet_stream(self.spark, self.args.landing, schema)
        self._drain(job(stream_df, self.warehouse, self.as_of))

    @_command("--warehouse", "--limit", "--channel")
    def top_terms(self):
        """Report the most mentioned terms."""
        limit = TERM_LIMIT.default if self.args.limit is None else self.args.limit
        return terms.top_terms(self.models["stg_messages"], limit, self.args.channel)

    @_command("--warehouse", "--days", "--channel")
    def channel_activity(self):
        """Report totals and recent daily activity per channel."""
        facts = self.models["fct_messages"]
        channels = self.models["dim_channels"]
        args = self.args
        return activity.channel_activity(
            facts, channels, self.as_of, args.days, args.channel
        )

    @_command("text", "--warehouse", "--limit", "--channel")
    def search(self):
        """Report the most viewed messages that match a search query."""
        facts = self.models["fct_messages"]
        channels = self.models["dim_channels"]
        limit = SEARCH_LIMIT.default if self.args.limit is None else self.args.limit
        return search.search_messages(
            facts, channels, self.args.text, limit, self.args.channel
        )

    @_command("--warehouse")
    def visual_content(self):
        """Report image usage and its lift in views per channel."""
        return visual.visual_content(*self.models.for_visual_content())

    @_command("--warehouse")
    def detection_summary(self):
        """Report images, confidence and views per image category."""
        return visual.summarise_detections(self.models["fct_image_detections"])

    @_command("--logs")
    def run_totals(self):
        """Report totals across the stored ingest run summaries."""
        return compute_run_totals(read_summary_folder(self.spark, self.args.logs))

    @_command("--logs")
    def latest_run(self):
        """Report message and image counts for the latest ingest run."""
        return get_latest_totals(read_summary_folder(self.spark, self.args.logs))

    @_command("--warehouse")
    def unused_folders(self):
        """List directories from superseded or incomplete writes, for a retention job to delete."""
        return "\n".join(self.warehouse.unused_folders())

    @_command()
    def queries(self):
        """List the jobs and reports available to the query command."""
        return "\n".join(
            f"{name:<31}{query.__doc__}" for name, query in QUERIES.items()
        )

    @_command("name", "data_dir")
    def query(self):
        """Run any job or report on a snapshot of the inputs, in a scratch warehouse."""
        return QUERIES[self.args.name](self.spark, self.args.data_dir)

    def _parquet(self, path: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            Folder(self.spark, path).require()
        )

    def _drain(self, writer: DataStreamWriter) -> None:
        run_available_now(writer, self.args.checkpoint)


def build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="the moment to take as now; UTC unless it has an offset",
    )
    common_parser.add_argument(
        "--output", help="write a report to this new folder, as Parquet"
    )
    common_parser.add_argument(
        "--show", type=int, default=100, help="how many rows of a report to print"
    )

    parser = argparse.ArgumentParser(prog="postmart")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, method in vars(Commands).items():
        if hasattr(method, "options"):
            help_kwargs = dict(help=method.__doc__, description=method.__doc__)
            subparser = subparsers.add_parser(
                name.replace("_", "-"), parents=[common_parser], **help_kwargs
            )
            subparser.set_defaults(run=method)
            for option in method.options:
                subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 for an invalid parameter, missing input or failed data test."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("postmart").setLevel(logging.INFO)
    try:
        result = args.run(Commands(args))
    except WarehouseError as error:
        print(f"postmart: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.show, truncate=80)
    elif result is not None:
        print(result)
    return 0
