"""The seven-column CSV format used to exchange detections.

The warehouse's own exports are written and read with Spark's CSV data source. External exports
are read line by line and validated first, because the CSV reader cannot distinguish missing
fields from empty ones or report which line is malformed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart import schemas
from postmart.errors import MissingInput
from postmart.functions.numbers import parse_double, parse_long
from postmart.storage.folders import Folder, source_path
from postmart.storage.table import Table

# Column names in file order. Joined with commas, they form the header.
CSV_COLUMNS = (
    "image_path",
    "channel_name",
    "message_id",
    "detected_class",
    "confidence",
    "image_category",
    "model_name",
)

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A field either starts with a quoted section (quotes escaped by doubling) or is read literally.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,]*+'


def export_table(spark: SparkSession, path: str) -> Table:
    """Return a table with atomic writes for exporting CSV with a header."""
    return Table(
        spark, path, schemas.DETECTION_ROWS, file_format="csv", options=_CSV_OPTIONS
    )


def read_export(table: Table) -> DataFrame:
    """Read a warehouse export, adding a ``line_id`` that increases within each file."""
    return (
        table.read().fillna("").withColumn("line_id", F.monotonically_increasing_id())
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or all CSV files under a folder, as line_id, file_name and line_text.

    ``line_id`` is a struct that sorts by file path, then by position in the file. Large files
    are split across tasks, and no task needs to count the lines in preceding splits.
    """
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.csv")
    line_id = F.struct(
        source_path().alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )
    lines = reader.text(Folder(spark, path).require())
    if lines.isEmpty():
        raise MissingInput(f"there is no CSV file at {path}")
    return lines.select(
        line_id.alias("line_id"),
        source_path().alias("file_name"),
        F.col("value").alias("line_text"),
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into seven typed fields and a validation status.

    The ``verdict`` column is skipped (header or empty line), short (fewer than seven fields or
    an unterminated quote), bad_id, bad_confidence or ok. Extra fields are ignored.
    """
    line = F.col("line_text")
    columns = {name: F.get("fields", index) for index, name in enumerate(CSV_COLUMNS)}
    columns["message_id"] = parse_long(F.trim(columns["message_id"]))
    columns["confidence"] = parse_double(F.trim(columns["confidence"]))
    status = (
        F.when(line.isin("", ",".join(CSV_COLUMNS)), "skipped")
        .when(F.col(CSV_COLUMNS[-1]).isNull(), "short")
        .when(F.col("message_id").isNull(), "bad_id")
        .when(F.col("confidence").isNull(), "bad_confidence")
        .otherwise("ok")
    )
    return (
        lines.withColumn("fields", _split_line(line))
        .withColumns(columns)
        .withColumn("verdict", status)
        .drop("fields")
    )


def validate_csv_files(parsed_lines: DataFrame) -> DataFrame:
    """Summarise ``parse_csv_lines`` output per file: error counts, first bad line and ``loadable``."""
    status = F.col("verdict")
    is_invalid = ~status.isin("skipped", "ok")
    first_invalid = F.min(F.when(is_invalid, F.struct("line_id", "line_text")))
    return parsed_lines.groupBy("file_name").agg(
        F.count_if(status != "skipped").alias("data_lines"),
        F.count_if(status == "short").alias("short_lines"),
        F.count_if(status == "bad_id").alias("bad_id_lines"),
        F.count_if(status == "bad_confidence").alias("bad_confidence_lines"),
        first_invalid["line_id"].alias("first_bad_line_id"),
        (F.count_if(is_invalid) == 0).alias("loadable"),
        first_invalid["line_text"].alias("first_bad_line"),
    )


def _split_line(line: Column) -> Column:
    """Split a line into unquoted fields. Return null if a quoted field is unterminated."""
    terminated_line = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN},)*+\z"),
        F.transform(fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, rf"\A{_QUOTED_PATTERN}", 1), F.lit('""'), F.lit('"')
    )
    return F.concat(unescaped, F.regexp_replace(field, rf"\A{_QUOTED_PATTERN}", ""))
