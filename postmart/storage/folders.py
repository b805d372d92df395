"""Directory operations and file streams for any file system that Spark supports."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.errors import MissingInput

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default, a stream ignores files over a week older than its newest one, such as restored files.
WATCH_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class Folder:
    """Access to a directory's entries and small marker files. Use Spark's readers for data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_of(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def uri(self) -> str:
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def full_path(self) -> str:
        """Return the fully qualified path, in the same format as ``source_path``."""
        return self._files.makeQualified(self._root).toString()

    def require(self) -> str:
        """Return the directory path, or raise ``MissingInput`` if it does not exist."""
        if not self.exists():
            raise MissingInput(f"{self.path} does not exist")
        return self.path

    def holds(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or ``[]`` if the directory is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, content: str | bytes) -> None:
        """Create a small file atomically."""
        temp_name = f".draft-{uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        if not self.try_rename(name, new_name):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def try_rename(self, name: str, new_name: str) -> bool:
        target = self._entry(new_name)
        self._files.mkdirs(target.getParent())
        return not self.holds(new_name) and self._files.rename(
            self._entry(name), target
        )

    def _entry(self, name: str):
        return self._path_of(self._root, name)


class TemporaryFolder(Folder):
    """A new directory under ``parent``, deleted when its ``with`` block or the application ends."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{str(parent).rstrip('/')}/postmart-{uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)


def source_path() -> Column:
    """Return each row's source file path. Filters on it prune files without opening them."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )


def watch_files(
    spark: SparkSession, folder: str, pattern: str = "*", files_per_batch: int = 100_000
) -> DataFrame:
    """Stream file_path, modified_at, size_bytes and content once per file, oldest first.

    As usual in Spark, empty files and names starting with ``_`` or ``.`` are ignored.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(
        **WATCH_OPTIONS, pathGlobFilter=pattern, maxFilesPerTrigger=files_per_batch
    )
    return reader.load(Folder(spark, folder).require()).select(
        source_path().alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        "content",
    )
