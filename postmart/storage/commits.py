"""Commit log that publishes completed writes. Only one writer can commit each version."""

import json
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from postmart.errors import ConcurrentWrite
from postmart.storage.folders import Folder


class Commit(NamedTuple):
    """Metadata for a write: its folder, label, partition count and the data it supersedes, either
    all earlier data (``replaces``) or the ``retired`` partitions, each as ``<write>/<value>``.
    """

    write: str
    label: str
    partitions: int
    replaces: bool
    retired: list[str]


class CommitLog:
    """The commit log of a single table. Versions start at 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._known: dict[str, Commit] = {}

    def all(self) -> list[Commit]:
        names = [name for name in self._folder.names() if name.isdigit()]
        for name in set(names) - set(self._known):
            self._known[name] = Commit(
                **json.loads(self._folder.read_text(f"{name}/commit.json"))
            )
        return [self._known[name] for name in names]

    def add(self, version: int, commit: Commit) -> None:
        """Record a commit, raising ``ConcurrentWrite`` if the version already exists.

        A rename never overwrites a non-empty folder, so when two writers race, exactly one
        reads back its own commit.
        """
        temp_dir = f".draft-{uuid4().hex}"
        commit_dir = f"{version:09d}"
        payload = json.dumps(commit._asdict())
        self._folder.write(f"{temp_dir}/commit.json", payload)
        renamed = self._folder.try_rename(temp_dir, commit_dir)
        if (
            not renamed
            or self._folder.read_text(f"{commit_dir}/commit.json") != payload
        ):
            raise ConcurrentWrite(
                f"another job wrote to {self._folder.path} meanwhile; run again"
            )

    def sql(self) -> str:
        """Return a scalar subquery that reads the log at query time, yielding the committed
        ``writes``, the ``first`` write that is still active and the ``retired`` partitions.
        """
        if not self._folder.holds("0-none"):
            self._folder.write("0-none", "")
        fields = "write string, replaces boolean, retired array<string>"
        return f"""(
            SELECT named_struct(
                'writes', collect_list(c.write),
                'first', coalesce(array_max(collect_list(if(c.replaces, c.write, NULL))), ''),
                'retired', flatten(collect_list(c.retired)))
            FROM (SELECT from_json(value, '{fields}') c FROM text.`{self._folder.path}/[0-9]*`))"""
