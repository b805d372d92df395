"""A persistent log of a run's completed stages."""

import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

from postmart.storage.folders import Folder


class CompletedStage(NamedTuple):
    """The 1-based number of the attempt that completed a stage, and the stage's metrics."""

    attempt: int
    metrics: Mapping[str, int]


class RunLog:
    """Tracks run progress in a shared folder, with one small file per attempt and completed stage."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def start_attempt(self) -> int:
        attempt = 1 + sum(name.startswith("attempt-") for name in self._folder.names())
        self._folder.write(f"attempt-{attempt}", "")
        return attempt

    def finished(self, stage: str) -> CompletedStage | None:
        if not self._folder.holds(f"{stage}.json"):
            return None
        return CompletedStage(**json.loads(self._folder.read_text(f"{stage}.json")))

    def record(self, stage: str, result: CompletedStage) -> None:
        self._folder.write(f"{stage}.json", json.dumps(result._asdict()))
