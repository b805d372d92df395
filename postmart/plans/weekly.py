"""The weekly job, which builds a validated star schema from fetched messages and image files."""

import logging
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from postmart.errors import RunStopped
from postmart.operators.detections import explode_detections
from postmart.operators.detectors import Detector
from postmart.plans import detections, ingest, marts
from postmart.plans.parallel import run_concurrently
from postmart.plans.run_log import CompletedStage, RunLog
from postmart.plans.warehouse import Warehouse
from postmart.sources.lake import Lake
from postmart.storage.table import new_label

log = logging.getLogger(__name__)

METRICS_SCHEMA = """
    total_messages bigint, total_images bigint, rows_inserted bigint, staged_rows bigint,
    channel_rows bigint, date_rows bigint, message_fact_rows bigint, jpg_files bigint,
    detection_rows bigint, detection_fact_rows bigint, matched_detection_rows bigint,
    tests_passed bigint, tests_warned bigint, run_status string"""

STAGES_SCHEMA = (
    "stage_no int, stage_name string, finished_in_run int, output_rows bigint"
)

Metrics = dict[str, int]


@dataclass
class WeeklyRun:
    """One run of the weekly job. Calling ``run`` again with the same ``run_id`` resumes it.

    Completed stages are logged and skipped on resume. Appends are labelled with the run id, so an
    interruption between a write and its run log entry creates no duplicates. An incomplete stage
    rebuilds its marts, so that fixes made after a failed validation take effect.

    Attributes:
        images: an image folder, or a DataFrame of files with path and content.
        severity: ``error`` aborts the run on data test failures; ``warn`` only counts them.
        should_stop: called with the stage name after its main output is written, before the rest
            of the stage. If it returns true, the run raises ``RunStopped``.
    """

    warehouse: Warehouse
    lake: Lake
    attempts: DataFrame
    fetched: DataFrame
    images: str | DataFrame
    detector: Detector
    as_of: datetime
    severity: str = "error"
    run_id: str = field(default_factory=new_label)
    should_stop: Callable[[str], bool] = lambda stage: False

    def run(self) -> dict[str, int | str]:
        """Run the remaining stages and return the metrics for the whole run."""
        run_log = self._run_log()
        attempt = run_log.start_attempt()
        metrics: Counter[str] = Counter()
        for name, stage in self._stages().items():
            result = run_log.finished(name)
            if result is None:
                log.info("run %s, attempt %d: %s", self.run_id, attempt, name)
                result = CompletedStage(attempt, stage())
                run_log.record(name, result)
            metrics.update(result.metrics)
        return {**metrics, "run_status": "success"}

    def stage_outputs(self) -> list[dict]:
        """Return each stage's current output row count and the attempt that completed it."""
        warehouse = self.warehouse
        run_log = self._run_log()
        counts = marts.count_rows(
            {
                "ingest": self.lake.records(),
                "load_raw": warehouse.raw_messages.read(),
                "build_marts": warehouse.fct_messages.read(),
                "detect": warehouse.detection_export.read(),
                "load_detections": warehouse.raw_detections.read(),
                "build_detection_fact": warehouse.fct_image_detections.read(),
            }
        )
        results = {name: run_log.finished(name) for name in self._stages()}
        return [
            {
                "stage_no": stage_no,
                "stage_name": name,
                "finished_in_run": result.attempt if result else None,
                "output_rows": counts[name],
            }
            for stage_no, (name, result) in enumerate(results.items(), start=1)
        ]

    def _stages(self) -> dict[str, Callable[[], Metrics]]:
        return {
            "ingest": self._ingest,
            "load_raw": self._load_raw,
            "build_marts": self._build_marts,
            "detect": self._detect,
            "load_detections": self._load_detections,
            "build_detection_fact": self._build_detection_fact,
        }

    def _ingest(self) -> Metrics:
        report = ingest.run_ingest(
            self.warehouse, self.lake, self.attempts, self.fetched, self.run_id
        )
        self._offer_stop("ingest")
        return {
            "total_messages": report.total_messages,
            "total_images": report.total_images,
        }

    def _load_raw(self) -> Metrics:
        report = ingest.load_lake(
            self.warehouse, self.lake, self.as_of, self.run_id, only_new=True
        )
        self._offer_stop("load_raw")
        return {"rows_inserted": report.inserted}

    def _build_marts(self) -> Metrics:
        marts.rebuild_message_marts(self.warehouse, self.as_of)
        self._offer_stop("build_marts")
        models = marts.Models(self.warehouse, self.as_of)
        model_by_metric = {
            "staged_rows": "stg_messages",
            "channel_rows": "dim_channels",
            "date_rows": "dim_dates",
            "message_fact_rows": "fct_messages",
        }
        return self._gate(
            model_by_metric.values(),
            {key: models[name] for key, name in model_by_metric.items()},
        )

    def _detect(self) -> Metrics:
        images = detections.open_images(self.warehouse, self.images)
        scores = detections.store_scores(
            self.warehouse, images, self.detector, self.run_id
        )
        self._offer_stop("detect")
        self.warehouse.detection_export.replace(explode_detections(scores), self.run_id)
        inventory = detections.list_images(self.warehouse, self.images)
        return {"jpg_files": inventory.filter("is_jpg").count()}

    def _load_detections(self) -> Metrics:
        detections.load_own_export(self.warehouse, self.as_of, self.run_id)
        self._offer_stop("load_detections")
        return {"detection_rows": self.warehouse.raw_detections.read().count()}

    def _build_detection_fact(self) -> Metrics:
        name = "fct_image_detections"
        marts.rebuild_mart(self.warehouse, name, self.as_of)
        self._offer_stop("build_detection_fact")
        fact = self.warehouse.fct_image_detections.read()
        matched = fact.filter("view_count is not null")
        return self._gate(
            [name], {"detection_fact_rows": fact, "matched_detection_rows": matched}
        )

    def _gate(
        self, model_names: Collection[str], dfs_to_count: Mapping[str, DataFrame]
    ) -> Metrics:
        """Validate the named models and collect row counts. Raises if an error-level test fails."""
        models = marts.Models(self.warehouse, self.as_of)
        validation, counts = run_concurrently(
            self.warehouse.spark,
            lambda: marts.validate_models(models, model_names, self.severity),
            lambda: marts.count_rows(dfs_to_count),
        )
        validation.enforce()
        num_warned = len(validation.failed)
        return counts | {
            "tests_passed": len(validation.results) - num_warned,
            "tests_warned": num_warned,
        }

    def _offer_stop(self, stage: str) -> None:
        if self.should_stop(stage):
            raise RunStopped(f"run {self.run_id} stopped during {stage}")

    def _run_log(self) -> RunLog:
        return RunLog(
            self.warehouse.spark, f"{self.warehouse.root}/logs/runs/{self.run_id}"
        )
