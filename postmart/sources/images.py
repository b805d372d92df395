"""The image folder, ``data/raw/images/<channel>/<message_id>.jpg``, whose paths carry the keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.functions.numbers import parse_long
from postmart.functions.paths import file_stem, file_suffix, parent_folder

# Prefix of stored image paths, and the file extensions treated as images.
IMAGE_ROOT = "data/raw/images/"
IMAGE_SUFFIXES = ("jpg", "jpeg", "png", "webp")


def build_image_path(channel: Column, message_id: Column) -> Column:
    """Build the storage path for a message's photo."""
    filename = F.concat(message_id.cast("string"), F.lit(".jpg"))
    return F.concat(F.lit(IMAGE_ROOT), channel, F.lit("/"), filename)


def is_image(path: Column | str) -> Column:
    """Check whether a path has a non-empty stem and an image extension (case-insensitive)."""
    return (file_stem(path) != "") & F.lower(file_suffix(path)).isin(*IMAGE_SUFFIXES)


def parse_image_path(path: Column | str) -> dict[str, Column]:
    """Extract channel_name and message_id from a path. The ID is null if the file cannot be scored."""
    return {
        "channel_name": parent_folder(path),
        "message_id": F.when(is_image(path), parse_long(file_stem(path))),
    }


def build_image_inventory(files: DataFrame) -> DataFrame:
    """Add the keys parsed from each file's path and a status: ok, bad_name or ignored.

    ``image_path`` starts at the image root, so it is independent of the mount point.
    File content is passed through without being inspected.
    """
    path = F.col("file_path")
    status = (
        F.when(F.col("message_id").isNotNull(), "ok")
        .when(is_image(path), "bad_name")
        .otherwise("ignored")
    )
    return files.withColumns(
        {
            "image_path": F.substr(
                path, F.greatest(F.instr(path, IMAGE_ROOT), F.lit(1))
            ),
            **parse_image_path(path),
            "is_jpg": path.endswith(".jpg"),
        }
    ).withColumn("status", status)
