"""Scratch storage for intermediate results that must survive executor loss."""

import re
import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from postmart.errors import WarehouseError
from postmart.schemas import column_names
from postmart.storage.folders import TemporaryFolder

# Local-mode masters, whose executors run as threads in one process and share its local disk.
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")

_SCOPE: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


class ScratchTable(NamedTuple):
    """A scratch table and the metrics observed while writing it."""

    rows: DataFrame
    measures: dict[str, Any]
    folder: TemporaryFolder

    def release(self) -> None:
        """Delete the table's files. ``rows`` must not be read afterwards."""
        self.folder.remove()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary directory under the cluster's shared checkpoint directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _LOCAL_MASTER_PATTERN.fullmatch(spark.sparkContext.master):
            raise WarehouseError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = f"file://{tempfile.gettempdir()}"
    return TemporaryFolder(spark, checkpoint_dir)


def write_scratch_table(
    rows: DataFrame, options: Mapping[str, str] | None = None, **metrics: Column
) -> ScratchTable:
    """Write ``rows`` to a scratch table, computing the aggregate ``metrics`` in the same pass.

    This truncates the lineage and gives the planner an actual size for later joins. The table
    lasts until it is released, or its scope or the application ends. ``options`` go to the writer.
    """
    folder = create_scratch_folder(rows.sparkSession)
    observation = Observation()
    _SCOPE.get([]).append(folder)
    path = f"{folder.path}/rows"
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    output_df = rows.observe(observation, *metric_columns) if metric_columns else rows
    output_df.write.options(**(options or {})).parquet(path)
    scratch_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return ScratchTable(scratch_df, observation.get if metric_columns else {}, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` with ``write_scratch_table`` and return only the resulting DataFrame."""
    return write_scratch_table(rows).rows


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the aggregate ``metrics`` computed in the same pass."""
    return write_scratch_table(rows, **metrics)[:2]


@contextmanager
def scratch_scope() -> Iterator[list[TemporaryFolder]]:
    """On exit, release the scratch tables this thread wrote inside the block. To keep a table,
    remove its folder from the yielded list."""
    folders: list[TemporaryFolder] = []
    token = _SCOPE.set(folders)
    try:
        yield folders
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or metrics that can be read without a Python worker."""
    columns = {name: [row[name] for row in rows] for name in column_names(schema)}
    return spark.createDataFrame(pa.table(columns), schema)
