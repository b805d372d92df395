"""Helpers shared by the tests."""

import math
import os
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postmart.queries import sql
from postmart.queries.snapshot import TABLES


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def parse_utc(text: str) -> datetime:
    """A UTC time from text like ``2025-06-01 12:00``."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema. Missing fields are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_snapshot(directory: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to ``directory`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def write_files(directory: Path, contents: dict[str, str | bytes]) -> str:
    """Write files under ``directory`` from a mapping of relative path to content."""
    for relative_path, content in contents.items():
        path = directory / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(directory)


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows_of(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples otherwise. Timestamps are in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    sorted_rows = sorted(_to_tuples(table), key=_row_sort_key)
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def connect_duckdb(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the snapshot's tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{snapshot_dir}/{name}.parquet'"
        )
    return connection


def run_sql_query(connection: duckdb.DuckDBPyConnection, query_name: str) -> pa.Table:
    return connection.sql(sql.build_statement(query_name)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names and rows, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    left = sorted(_to_tuples(actual), key=_row_sort_key)
    right = sorted(_to_tuples(expected), key=_row_sort_key)
    for found, wanted in zip(left, right):
        assert found == wanted or all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _row_sort_key(row: tuple) -> tuple:
    def value_sort_key(value):
        if value is None or value != value:
            return (0, 0)
        if isinstance(value, (list, dict)):
            return (1, repr(value))
        return (1, round(value, 9) if isinstance(value, float) else value)

    return tuple(map(value_sort_key, row))


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-12)
    return found == wanted
