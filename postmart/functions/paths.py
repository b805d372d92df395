"""Column expressions for parsing slash-separated file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: Column | str) -> Column:
    """Return the path component after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the parent directory name, or an empty string if there is none."""
    return F.substring_index(
        F.substring_index(F.concat(F.lit("/"), path), "/", -2), "/", 1
    )


def file_stem(path: Column | str) -> Column:
    """Return the file name without its last extension, or an empty string if it has no dot."""
    return F.left(
        file_name(path), F.length(file_name(path)) - F.length(file_suffix(path)) - 1
    )


def file_suffix(path: Column | str) -> Column:
    """Return the extension after the last dot, or the full file name if it has no dot."""
    return F.substring_index(file_name(path), ".", -1)
