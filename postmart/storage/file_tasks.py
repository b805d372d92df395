"""Executor-side functions that list, read and write files by path using PyArrow filesystems."""

import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_BYTES = 16 * 2**20

Batches = Iterator[pa.RecordBatch]


def list_below(uri: str, recursive: bool, batches: Batches) -> Batches:
    """Yield metadata for each file_path, or its entries if it is a folder. Folder sizes are null."""
    fs, root = _open(uri)
    for batch in batches:
        paths = [f"{root}/{path}" for path in batch["file_path"].to_pylist()]
        file_infos = fs.get_file_info(paths)
        yield _to_metadata_batch([entry for entry in file_infos if entry.is_file], root)
        for folder in (entry for entry in file_infos if not entry.is_file):
            selector = FileSelector(
                folder.path, allow_not_found=True, recursive=recursive
            )
            yield _to_metadata_batch(fs.get_file_info(selector), root)


def add_content(uri: str, batches: Batches) -> Batches:
    """Append a ``content`` column with the bytes of each row's file."""
    fs, root = _open(uri)
    for batch in batches:
        start, buffered_bytes, contents = 0, 0, []
        for end, path in enumerate(batch["relative_path"].to_pylist(), start=1):
            with fs.open_input_stream(f"{root}/{path}", compression=None) as source:
                contents.append(source.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                yield batch[start:end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                start, buffered_bytes, contents = end, 0, []


def write_members(uri: str, brackets: str, batches: Batches) -> Batches:
    """Stream (path, member) rows, sorted by path, into JSON files, writing each atomically."""
    fs, root = _open(uri)
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for path, members in groupby(rows, itemgetter(0)):
        if ".." in path.split("/"):
            raise ValueError(f"{path} leads out of {root}")
        folder = f"{root}/{path}".rpartition("/")[0]
        temp_path = f"{folder}/.draft-{uuid4().hex}"
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path, buffer_size=2**16) as sink:
            for index, (_, member) in enumerate(members):
                sink.write(f"{',' if index else brackets[0]}\n{member}".encode())
            sink.write(f"\n{brackets[1]}\n".encode())
        fs.move(temp_path, f"{root}/{path}")
        yield pa.record_batch({"file_path": [path]})


def _open(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _to_metadata_batch(entries: list, root: str) -> pa.RecordBatch:
    sizes = [entry.size if entry.is_file else None for entry in entries]
    columns = {
        "file_path": pa.array(
            [entry.path[len(root) + 1 :] for entry in entries], pa.string()
        ),
        "modified_at": pa.array(
            [entry.mtime for entry in entries], pa.timestamp("us", "UTC")
        ),
        "size_bytes": pa.array(sizes, pa.int64()),
    }
    return pa.record_batch(columns)
