"""Tests for each type of data quality check, with both passing and failing rows."""

import pytest

from postmart import schemas
from postmart.errors import DataTestsFailed, InvalidParameter
from postmart.quality import audits, checks, suites
from postmart.quality.verdict import validate_tables
from postmart.queries.snapshot import AS_OF
from tests.support import parse_utc, make_df, rows_of


@pytest.fixture
def tables(spark):
    values = [1, 1, 1, -2, -2, 3, None, None]
    return {
        "child": make_df(
            spark, "id int, n int", [{"id": i, "n": n} for i, n in enumerate(values)]
        ),
        "parent": make_df(spark, "n int", [{"n": n} for n in (1, 1, 9, None)]),
    }


def test_each_check_reports_failure_count_and_failing_rows(tables):
    cases = [
        (checks.not_null("child", "n"), 2, [6, 7]),
        (checks.non_negative("child", "n"), 2, [3, 4]),
        (checks.in_range("child", "n", 0, 1), 3, [3, 4, 5]),
        (checks.accepted_values("child", "n", [1]), 2, [3, 4, 5]),
        (checks.unique("child", "n"), 2, [0, 1, 2, 3, 4]),
        (checks.relationships("child", "n", "parent"), 3, [3, 4, 5]),
        (checks.no_orphans("child", "n", "parent"), 5, [3, 4, 5, 6, 7]),
    ]
    results = checks.run_checks([check for check, _, _ in cases], tables)
    assert dict(rows_of(results, "test_name", "failures")) == {
        c.test: n for c, n, _ in cases
    }
    for check, _, failing_ids in cases:
        assert rows_of(checks.get_failing_rows(check, tables), "id") == failing_ids


def test_only_error_severity_fails_validation(tables):
    failing = checks.not_null("child", "n")
    passing = checks.unique("child", "n", within=["id"])
    validate_tables(
        [passing, failing.at_severity("warn")], tables, severity="error"
    ).enforce()
    validate_tables([passing, failing], tables, severity="warn").enforce()
    with pytest.raises(DataTestsFailed):
        validate_tables([passing, failing], tables).enforce()
    with pytest.raises(InvalidParameter):
        failing.at_severity("fatal")


@pytest.fixture
def spoilt_models(spark):
    """Return models that violate the checks with an all-null row and two identical invalid rows."""
    invalid_rows = {
        "stg_messages": {
            "channel_type": "x",
            "message_date": parse_utc("2030-01-01"),
            "view_count": -1,
        },
        "dim_channels": {"channel_key": "k", "channel_name": "n", "channel_type": "x"},
        "dim_dates": {"date_key": 1, "full_date": parse_utc("2025-01-01").date()},
        "fct_messages": {"message_key": "m", "channel_key": "lost", "date_key": 2},
        "fct_image_detections": {
            "detection_key": "d",
            "channel_key": "lost",
            "date_key": 2,
            "image_category": "x",
            "confidence_score": 1.5,
            "has_detection": True,
        },
    }
    return {
        name: make_df(spark, getattr(schemas, name.upper()), [{}, row, row])
        for name, row in invalid_rows.items()
    }


def test_declared_checks_fail_on_invalid_data(spoilt_models):
    declared_checks = suites.model_tests(AS_OF) + suites.detection_fact_tests()
    assert len(declared_checks) == 39 + 8
    passed = checks.run_checks(declared_checks, spoilt_models).filter("passed")
    # This check cannot fail because it accepts both possible values of a boolean column.
    assert rows_of(passed, "test_name", "column_name") == [
        ("accepted_values", "has_image")
    ]


def test_broken_references_distinguish_missing_keys_from_null_keys(spoilt_models):
    broken_references = audits.find_broken_references(spoilt_models).filter(
        "model_name = 'fct_messages'"
    )
    assert rows_of(broken_references, "column_name", "problem", "row_count") == [
        ("channel_key", "missing_key", 2),
        ("channel_key", "null_key", 1),
        ("date_key", "missing_key", 2),
        ("date_key", "null_key", 1),
    ]
