"""Read all files under a directory as a DataFrame.

Whole directories are read with Spark's binaryFile source. Arrow tasks cover what Spark's file
sources cannot do: read more files than the driver can list, list and read empty files and names
starting with ``_`` or ``.``, read only the paths selected by a join, and write named files.
"""

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.relational.joins import lookup_join
from postmart.relational.sizes import IntSetting
from postmart.storage.file_tasks import add_content, list_below, write_members
from postmart.storage.folders import Folder, source_path
from postmart.storage.scratch import (
    ScratchTable,
    create_literal_df,
    materialize,
    write_scratch_table,
)

FILE_STATE_COLUMNS = ("file_path", "modified_at", "size_bytes")

# Maximum number of files in a tree read with Spark's file source, which collects every file's
# status on the driver and plans a task for every few files.
SCANNED_FILES = IntSetting("spark.postmart.scannedFiles", 10_000)

_LISTING_SCHEMA = "file_path string, modified_at timestamp, size_bytes bigint"

# Target input size per task, and the estimated cost of opening one file, in bytes.
_BYTES_PER_TASK = 128 * 2**20
_FILE_OPEN_COST_BYTES = 2**16

# Bypass Hadoop's local checksum files, which go stale when another tool rewrites a file.
_SCAN_OPTIONS = {
    "recursiveFileLookup": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class FileTree:
    """The files under ``root``, identified by ``prefix`` plus their relative path.

    Attributes:
        packed: additional files, as a DataFrame with the same columns as ``read``. A file in the
            directory takes precedence over a packed file with the same path.
        skipped: top-level names to exclude from the tree.
    """

    spark: SparkSession
    root: str
    packed: DataFrame | None = None
    prefix: str = ""
    skipped: Collection[str] = ()

    def scan(
        self, file_filter: Callable[[DataFrame], DataFrame] = lambda files: files
    ) -> DataFrame:
        """Like ``read``, but via Spark's file source. ``file_filter`` may only use file_path.

        For files read by that source, modified_at has millisecond precision. A tree exceeding
        ``SCANNED_FILES`` is read entirely by Arrow tasks to keep its listing off the driver.
        """
        if not self._top_names():
            return self.read(file_filter)
        listing = self._stored_listing()
        if listing.measures["files"] > SCANNED_FILES.of(self.spark):
            return self._open(listing, file_filter)
        scanned_files = file_filter(self._ordinary_files())
        scanned_paths = materialize(scanned_files.select("file_path"))
        remaining_files = self._open(
            listing,
            lambda files: lookup_join(
                file_filter(files), scanned_paths, ["file_path"], "left_anti"
            ),
        )
        return scanned_files.unionByName(remaining_files)

    def read(
        self, file_filter: Callable[[DataFrame], DataFrame] = lambda files: files
    ) -> DataFrame:
        """Return file_path, modified_at, size_bytes and content for the selected files.

        ``file_filter`` may filter on the first three columns. Excluded files are never opened.
        """
        if self.packed is not None and not self._top_names():
            return file_filter(self.packed)
        return self._open(self._stored_listing(), file_filter)

    def listing(self) -> DataFrame:
        """List file_path, modified_at and size_bytes, walking second-level folders in parallel."""
        names = [{"file_path": name} for name in self._top_names()]
        entries = create_literal_df(self.spark, names, "file_path string")
        for recursive in (False, True):
            paths = entries.select("file_path")
            paths = (
                paths.repartition(self._cores(), "file_path") if recursive else paths
            )
            entries = paths.mapInArrow(
                partial(list_below, self._uri(), recursive), _LISTING_SCHEMA
            )
        files = entries.filter(F.col("size_bytes").isNotNull())
        return files.withColumn("file_path", F.concat(F.lit(self.prefix), "file_path"))

    def write_json(
        self, members: DataFrame, order_by: Sequence[Column | str], brackets: str
    ) -> None:
        """Write one JSON array or object per ``file_path``, from the text of each ``member``.

        ``brackets`` is ``[]`` or ``{}``. Files are streamed from sorted rows, so they can be any
        size. Each atomically replaces any existing file at its path; other files are untouched.
        """
        sorted_members = members.repartition("file_path").sortWithinPartitions(
            "file_path", *order_by
        )
        written_paths = sorted_members.select(
            self._relative_path(), "member"
        ).mapInArrow(partial(write_members, self._uri(), brackets), "file_path string")
        written_paths.write.format("noop").mode("append").save()

    def _stored_listing(self) -> ScratchTable:
        cost = F.sum(F.col("size_bytes") + _FILE_OPEN_COST_BYTES)
        return write_scratch_table(self.listing(), files=F.count("*"), cost=cost)

    def _open(
        self, listing: ScratchTable, file_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        num_tasks = max(
            self._cores(), (listing.measures["cost"] or 0) // _BYTES_PER_TASK
        )
        selected_files = file_filter(listing.rows).select(
            *FILE_STATE_COLUMNS, self._relative_path()
        )
        selected_files = selected_files.repartition(num_tasks, "file_path")
        schema = f"{_LISTING_SCHEMA}, relative_path string, content binary"
        loaded_files = selected_files.mapInArrow(
            partial(add_content, self._uri()), schema
        ).drop("relative_path")
        if self.packed is None:
            return loaded_files
        # Sort-merge join the two path lists so that only their intersection has to be broadcast.
        folder_paths = listing.rows.select("file_path").hint("merge")
        shadowed_paths = self.packed.select("file_path").join(
            folder_paths, "file_path", "left_semi"
        )
        packed_only = lookup_join(
            file_filter(self.packed),
            materialize(shadowed_paths),
            ["file_path"],
            "left_anti",
        )
        return loaded_files.unionByName(packed_only)

    def _ordinary_files(self) -> DataFrame:
        root = Folder(self.spark, self.root).full_path()
        reader = self.spark.read.format("binaryFile").options(**_SCAN_OPTIONS)
        files = reader.load(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root))
        path = F.substr(source_path(), F.lit(len(root) + 2))
        return files.filter(
            ~F.substring_index(path, "/", 1).isin(*self.skipped)
        ).select(
            F.concat(F.lit(self.prefix), path).alias("file_path"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("_metadata.file_size").alias("size_bytes"),
            "content",
        )

    def _relative_path(self) -> Column:
        return F.substr("file_path", F.lit(len(self.prefix) + 1)).alias("relative_path")

    def _top_names(self) -> list[str]:
        return [
            name
            for name in Folder(self.spark, self.root).names()
            if name not in self.skipped
        ]

    def _uri(self) -> str:
        return Folder(self.spark, self.root).uri()

    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism


def to_packed_files(files: DataFrame) -> DataFrame:
    """Convert file_path, text content and optional modified_at to ``FileTree``'s packed schema."""
    modified_at = (
        F.col("modified_at") if "modified_at" in files.columns else F.lit(None)
    )
    return files.select(
        "file_path",
        modified_at.cast("timestamp").alias("modified_at"),
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.col("content").cast("binary"),
    )


def decode_content(files: DataFrame) -> DataFrame:
    """Decode the content column as UTF-8. Invalid content becomes null."""
    return files.withColumn(
        "content", F.try_validate_utf8(F.col("content").cast("string"))
    )
