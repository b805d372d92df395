"""Summarise data quality check results into an overall status that can fail a job."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from postmart.errors import DataTestsFailed
from postmart.quality.checks import Check, run_checks
from postmart.storage.scratch import create_literal_df

log = logging.getLogger(__name__)

_RESULTS_SCHEMA = """
    table_name string, test_name string, column_name string, severity string, failures bigint,
    passed boolean"""


@dataclass(frozen=True)
class ValidationReport:
    """The collected results of ``run_checks``, with one row per check."""

    results: Sequence[Row]

    @property
    def failed(self) -> list[Row]:
        """The results of all failed checks, regardless of severity."""
        return [result for result in self.results if not result.passed]

    @property
    def errors(self) -> list[Row]:
        return [result for result in self.failed if result.severity == "error"]

    @property
    def status(self) -> str:
        """``failed`` if any check with error severity failed, otherwise ``success``."""
        return "failed" if self.errors else "success"

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(
            spark, [result.asDict() for result in self.results], _RESULTS_SCHEMA
        )

    def enforce(self) -> None:
        """Raise ``DataTestsFailed`` unless the status is success."""
        if self.errors:
            raise DataTestsFailed("; ".join(map(_format_result, self.errors)))


def validate_tables(
    checks: Sequence[Check], tables: Mapping[str, DataFrame], severity: str = "error"
) -> ValidationReport:
    """Run all checks without stopping on failure, and log those that fail.

    ``severity`` overrides the severity of checks declared as errors. Warnings are unaffected.
    """
    checks = [
        check if check.severity == "warn" else check.at_severity(severity)
        for check in checks
    ]
    report = ValidationReport(run_checks(checks, tables).collect())
    for result in report.failed:
        log.warning("%s: %s", result.severity, _format_result(result))
    log.info("%d data tests: %s", len(checks), report.status)
    return report


def _format_result(result: Row) -> str:
    return f"{result.test_name}({result.table_name}.{result.column_name}) x{result.failures}"
