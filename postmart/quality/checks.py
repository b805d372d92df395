"""Define data quality checks for any table and run them all in a single scan per table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.errors import InvalidParameter
from postmart.functions.times import to_utc
from postmart.storage.scratch import create_literal_df

SEVERITIES = ("error", "warn")

_CHECK_METADATA_SCHEMA = """
    check_no int, table_name string, test_name string, column_name string, severity string"""


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality check. Create instances with the factory functions below.

    A check filters ``table`` by the SQL predicate ``where`` and groups the rows by ``by``. Its
    ``kind`` determines which groups fail and how failures are counted:

    - rows: every group, one failure per row;
    - values: every group, one failure per group;
    - repeats: groups with more than one row, one failure per group;
    - orphans: groups with no matching ``parent_by`` key in ``parent``, one failure per row.
    """

    table: str
    test: str
    column: str
    kind: str
    where: str
    by: tuple[str, ...] = ()
    parent: str | None = None
    parent_by: tuple[str, ...] = ()
    severity: str = "error"

    def at_severity(self, severity: str) -> "Check":
        """Return a copy with the given severity. Errors fail a run; warnings do not."""
        if severity not in SEVERITIES:
            raise InvalidParameter(
                f"severity must be one of {SEVERITIES}, not {severity!r}"
            )
        return replace(self, severity=severity)


def forbid(table: str, test_name: str, column: str, condition: str) -> Check:
    """Build a check that fails for every row matching the SQL ``condition``."""
    return Check(table, test_name, column, "rows", condition)


def not_null(table: str, column: str) -> Check:
    return forbid(table, "not_null", column, f"`{column}` IS NULL")


def non_negative(table: str, column: str) -> Check:
    return forbid(table, "non_negative", column, f"`{column}` < 0")


def no_future(table: str, column: str, as_of: datetime) -> Check:
    return forbid(
        table, "no_future", column, f"`{column}` > TIMESTAMP '{to_utc(as_of)}'"
    )


def in_range(
    table: str, column: str, low: float, high: float, only: str = "true"
) -> Check:
    """Build a check that fails for out-of-range values and NaN in rows matching ``only``."""
    out_of_range = f"`{column}` NOT BETWEEN {low} AND {high}"
    return forbid(table, "in_range", column, f"{out_of_range} AND ({only})")


def accepted_values(
    table: str, column: str, values: Sequence[str | int | bool]
) -> Check:
    """Build a check that fails once per distinct value not in ``values``. Nulls pass."""
    not_accepted = f"`{column}` NOT IN ({', '.join(map(_to_sql_literal, values))})"
    return Check(table, "accepted_values", column, "values", not_accepted, (column,))


def unique(table: str, column: str, within: Sequence[str] = ()) -> Check:
    """Build a check that fails once per duplicated value in each ``within`` group. Nulls pass."""
    key_cols = (column, *within)
    return Check(
        table, "unique", column, "repeats", _all_not_null_sql(key_cols), key_cols
    )


def relationships(
    table: str,
    column: str,
    parent: str,
    parent_column: str | None = None,
    within: Sequence[str] = (),
) -> Check:
    """Build a foreign key check that fails for each row with no match in ``parent``. Nulls pass."""
    key_cols = (column, *within)
    parent_key_cols = (parent_column or column, *within)
    return Check(
        table,
        "relationships",
        column,
        "orphans",
        _all_not_null_sql(key_cols),
        key_cols,
        parent,
        parent_key_cols,
    )


def no_orphans(table: str, column: str, parent: str) -> Check:
    """Build a ``relationships`` check that also fails for null keys."""
    return replace(
        relationships(table, column, parent), test="no_orphans", where="true"
    )


def run_checks(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check with its severity, ``failures`` count and ``passed`` flag."""
    failure_counts_df = (
        _aggregate_failures(checks, tables)
        .groupBy("check_no")
        .agg(F.sum("failures").alias("failures"))
    )
    return (
        _build_check_metadata(checks, tables)
        .join(failure_counts_df, "check_no", "left")
        .fillna({"failures": 0})
        .withColumn("passed", F.col("failures") == 0)
        .drop("check_no")
    )


def get_failing_values(
    checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each failing value, as an array of strings, with its row count."""
    failures_df = _aggregate_failures(checks, tables).select(
        "check_no", "value", "row_count"
    )
    return (
        _build_check_metadata(checks, tables)
        .join(failures_df, "check_no")
        .drop("check_no")
    )


def get_failing_rows(check: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the full rows that fail a check, so they can be inspected and fixed."""
    filtered_df = tables[check.table].filter(check.where)
    key_cols = list(check.by)
    if check.kind == "repeats":
        duplicate_keys_df = (
            filtered_df.groupBy(*key_cols).count().filter(F.col("count") > 1)
        )
        return filtered_df.join(duplicate_keys_df, key_cols, "left_semi").select(
            *filtered_df.columns
        )
    if check.kind == "orphans":
        parent_keys_df = (
            tables[check.parent].select(*check.parent_by).toDF(*key_cols).distinct()
        )
        return filtered_df.join(parent_keys_df, key_cols, "left_anti").select(
            *filtered_df.columns
        )
    return filtered_df


def _aggregate_failures(
    checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return check_no, value, row_count and failures for every failing group.

    Each table is scanned once to emit the values for all of its checks. Parent tables emit their
    keys the same way, so one aggregation evaluates every kind of check without a join. Partial
    aggregation handles skew: even a value found in a third of all rows yields one count per task.
    """
    table_names = dict.fromkeys(
        name for check in checks for name in (check.table, check.parent) if name
    )
    check_values_df = reduce(
        DataFrame.union,
        [_explode_check_values(checks, name, tables[name]) for name in table_names],
    )

    def is_kind(kind: str) -> Column:
        return F.col("check_no").isin(
            [i for i, check in enumerate(checks) if check.kind == kind]
        )

    row_count = F.col("row_count")
    failure_count = (
        F.when(is_kind("rows"), row_count)
        .when(is_kind("values"), 1)
        .when(is_kind("repeats") & (row_count > 1), 1)
        .when(is_kind("orphans") & ~F.col("has_parent"), row_count)
    )
    return (
        check_values_df.groupBy("check_no", "value")
        .agg(
            F.count_if(~F.col("is_parent")).alias("row_count"),
            F.bool_or("is_parent").alias("has_parent"),
        )
        .withColumn("failures", failure_count)
        .filter(F.col("failures").isNotNull())
    )


def _explode_check_values(
    checks: Sequence[Check], table_name: str, df: DataFrame
) -> DataFrame:
    def build_struct_sql(
        check_no: int, condition: str, key_cols: Sequence[str], is_parent: bool
    ) -> str:
        string_casts = ", ".join(f"string(`{column}`)" for column in key_cols)
        value_sql = f"cast(array({string_casts}) AS array<string>)"
        fields = (
            f"{check_no} AS check_no, {value_sql} AS value, {is_parent} AS is_parent"
        )
        return f"if({condition}, struct({fields}), NULL)"

    struct_exprs = []
    for check_no, check in enumerate(checks):
        if check.table == table_name:
            struct_exprs.append(
                build_struct_sql(check_no, check.where, check.by, is_parent=False)
            )
        if check.parent == table_name:
            struct_exprs.append(
                build_struct_sql(
                    check_no,
                    _all_not_null_sql(check.parent_by),
                    check.parent_by,
                    is_parent=True,
                )
            )
    return (
        df.selectExpr(f"explode(array({', '.join(struct_exprs)})) AS item")
        .filter(F.col("item").isNotNull())
        .select("item.*")
    )


def _build_check_metadata(
    checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> DataFrame:
    rows = [
        {
            "check_no": check_no,
            "table_name": check.table,
            "test_name": check.test,
            "column_name": check.column,
            "severity": check.severity,
        }
        for check_no, check in enumerate(checks)
    ]
    return create_literal_df(
        tables[checks[0].table].sparkSession, rows, _CHECK_METADATA_SCHEMA
    )


def _all_not_null_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"`{name}` IS NOT NULL" for name in columns)


def _to_sql_literal(value: str | int | bool) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)
