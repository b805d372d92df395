"""Weekly job queries: a full run, and a run resumed after an interruption."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from postmart.errors import RunStopped
from postmart.operators.detectors import STAND_IN
from postmart.plans.weekly import METRICS_SCHEMA, STAGES_SCHEMA, WeeklyRun
from postmart.queries.snapshot import AS_OF, Snapshot
from postmart.storage.scratch import create_literal_df


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job with the stub detector and warn-only data tests; return its metrics."""
    return create_literal_df(
        spark, [_build_weekly_run(Snapshot(spark, data_dir)).run()], METRICS_SCHEMA
    )


def full_refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the weekly job during detection, resume it, and return its stage outputs."""
    job = _build_weekly_run(Snapshot(spark, data_dir))
    with suppress(RunStopped):
        replace(job, should_stop=lambda stage: stage == "detect").run()
    job.run()
    return create_literal_df(spark, job.stage_outputs(), STAGES_SCHEMA)


def _build_weekly_run(snapshot: Snapshot) -> WeeklyRun:
    return WeeklyRun(
        warehouse=snapshot.warehouse(),
        lake=snapshot.lake(),
        attempts=snapshot["scrape_attempts"],
        fetched=snapshot["fetched_messages"],
        images=snapshot["image_files"],
        detector=STAND_IN,
        as_of=AS_OF,
        severity="warn",
    )
