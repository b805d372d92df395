"""A table with atomic commits, stored as a directory of standard Spark writes.

Each write goes to a new subdirectory and becomes visible on commit. Nothing is overwritten or
deleted, so a job can read the table it is replacing, an interrupted write loses no data, and
readers never see a partial write. A write whose label is already committed is skipped, which
makes retries idempotent. If two writers run concurrently, the second to commit fails.
"""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from postmart.errors import InvalidParameter, MissingInput
from postmart.relational.grouping import next_row_id
from postmart.relational.joins import prefilter_by_keys
from postmart.relational.sizes import is_small_input, repartition_if_small
from postmart.storage.commits import Commit, CommitLog
from postmart.storage.folders import Folder
from postmart.storage.scratch import cached, create_literal_df

_LABEL = re.compile(r"[A-Za-z0-9_.-]+")

# The seed is treated as a single-partition write whose name sorts before all others.
_SEED_VERSION = "0"


def new_label() -> str:
    """Generate a unique write label."""
    return uuid4().hex


@dataclass(frozen=True)
class Table:
    """A stored table. Until its first write, it contains only the ``seed`` rows, if any.

    Attributes:
        key: the columns on which ``upsert`` matches rows.
        required: non-nullable columns. A null in any of them fails the whole write.
        numbered: whether to generate a ``row_id`` for written rows that lack one.
        partition_by: the partition column. Each partition can be read or rewritten independently.
        partition_as: the SQL expression for the partition column, if it is not in the schema.
        fixed_partitions: keys never move between partitions, so lookups can prune to a batch's own.
        sort_by: the sort columns within each file of a partitioned table.
        seed: path to initial Parquet data, which is read in place and never modified.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    required: Sequence[str] = ()
    numbered: bool = False
    partition_by: str | None = None
    partition_as: str | None = None
    fixed_partitions: bool = False
    sort_by: Sequence[str] = ()
    seed: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        return self.seed is not None or self.version() > 0

    def writes(self) -> list[str]:
        """Return the IDs of the writes that still contain live data."""
        return [
            write_id for write_id in self._live_writes()[0] if write_id != _SEED_VERSION
        ]

    def reads_seed(self) -> bool:
        """Return whether the seed is still live, i.e. has not been superseded by a later write."""
        return _SEED_VERSION in self._live_writes()[0]

    def version(self) -> int:
        """Return the number of committed writes."""
        return len(self._commits.all())

    def read(self) -> DataFrame:
        """Return a snapshot of the current table, unaffected by later writes."""
        return self._live_rows().drop("partition")

    def matching(self, batch: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``batch``. Evaluates ``batch`` more than once."""
        return self._matching(self._live_rows(), batch).drop("partition")

    def history(self) -> DataFrame:
        """Return the rows of all ``writes``, with a ``write`` column that sorts in commit order."""
        return self._scan(self.writes()).select(*self._fields.names, "write")

    def rows_of(self, label: str) -> DataFrame:
        """Return the rows committed under ``label``."""
        write_ids = [
            commit.write for commit in self._commits.all() if commit.label == label
        ]
        if not write_ids:
            raise MissingInput(f"{self.path} has no finished write labelled {label}")
        return self._scan(write_ids).selectExpr(*self._fields.names)

    def has_write(self, label: str | None) -> bool:
        return any(commit.label == label for commit in self._commits.all())

    def replace(
        self, df: DataFrame, label: str | None = None, after: int | None = None
    ) -> None:
        """Replace the table's contents with ``df``.

        If ``df`` is derived from this table, pass the ``version`` captured before reading it as
        ``after``. The write then fails if another write has been committed since.
        """
        self._write(df, label, after, replaces=True)

    def append(
        self, df: DataFrame, label: str | None = None, after: int | None = None
    ) -> None:
        """Append ``df``. If the table has a key, the appended keys must not already exist."""
        self._write(df, label, after)

    def upsert(
        self, df: DataFrame, label: str | None = None, after: int | None = None
    ) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key.

        Only partitions that contain a matching key are rewritten.
        """
        if not self.key:
            raise InvalidParameter(f"{self.path} has no key to upsert by")
        if self.has_write(label):
            return
        after = self.version() if after is None else after
        key_columns = list(self.key)
        existing_df = self._live_rows()
        with cached(df.selectExpr(*self._fields.names)) as updates_df:
            affected_partitions = (
                self._matching(existing_df, updates_df)
                .agg(F.collect_set("partition"))
                .first()[0]
            )
            unchanged_df = existing_df.where(
                F.col("partition").isin(affected_partitions)
            ).join(updates_df, key_columns, "left_anti")
            merged_df = updates_df.unionByName(unchanged_df.drop("partition"))
            self._write(merged_df, label, after, retired=affected_partitions)

    def compact(self) -> None:
        """Compact the table into a single write so that readers can skip the earlier ones."""
        version = self.version()
        self.replace(self.read(), after=version)

    def sql(self) -> str:
        """Build a view query that reads a Parquet table's latest snapshot each time it runs.

        The result includes the partition column to allow partition pruning.
        """
        self._leave_schema_file()
        derived_columns = (
            [f"int({self.partition_by}) {self.partition_by}"]
            if self.partition_as
            else []
        )
        columns = ", ".join([*self._fields.names, *derived_columns])
        state = "(SELECT * FROM commits)"

        def is_live(write_id: str, partition: str) -> str:
            return f"{write_id} >= {state}.first AND NOT array_contains({state}.retired, {partition})"

        query = f"""WITH commits AS {self._commits.sql()}
            SELECT {columns} FROM parquet.`{self.path}`
            WHERE array_contains({state}.writes, write)
                AND {is_live("write", self._partition_name)}"""
        if not self.seed:
            return query
        seed_columns = self.spark.read.parquet(self.seed).columns
        seed_exprs = [
            name if name in seed_columns else "NULL" for name in self._fields.names
        ]
        seed_exprs += [self.partition_as] if self.partition_as else []
        return f"""{query}
            UNION ALL SELECT {", ".join(seed_exprs)} FROM parquet.`{self.seed}`
            WHERE {is_live(repr(_SEED_VERSION), repr(_SEED_VERSION))}"""

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and abandoned writes that a retention policy may delete.

        A write is listed only after two later writes have committed. Until then it may still be
        in progress, have active readers, or carry the label of a batch about to be replayed.
        """
        cutoff, (live_writes, _) = (
            f"write={self.version() - 1:09d}",
            self._live_writes(),
        )
        candidates = [
            name for name in self._folder.names() if "write=0" < name < cutoff
        ]
        return [
            f"{self.path}/{name}"
            for name in candidates
            if name.removeprefix("write=") not in live_writes
        ]

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _commits(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_commits")

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def _partition_name(self) -> str:
        return f"concat_ws('/', write, string({self.partition_by or 'NULL'}))"

    def _live_writes(self) -> tuple[list[str], list[str]]:
        """Return the writes that still contain live rows, and their retired partitions."""
        partition_counts, retired = {_SEED_VERSION: 1} if self.seed else {}, []
        for commit in self._commits.all():
            if commit.replaces:
                partition_counts.clear()
            partition_counts[commit.write] = commit.partitions
            retired += commit.retired
        live_counts = Counter(partition_counts) - Counter(
            name.split("/")[0] for name in retired
        )
        return list(live_counts), [
            name for name in retired if name.split("/")[0] in live_counts
        ]

    def _live_rows(self) -> DataFrame:
        write_ids, retired = self._live_writes()
        non_seed_ids = [write_id for write_id in write_ids if write_id != _SEED_VERSION]
        if _SEED_VERSION in write_ids:
            seed_df = self.spark.read.schema(self.schema).parquet(self.seed)
            seed_df = seed_df.withColumn("partition", F.lit(_SEED_VERSION))
            if not non_seed_ids:
                return seed_df
        df = self._scan(non_seed_ids).selectExpr(
            *self._fields.names, f"{self._partition_name} partition"
        )
        df = df.where(~F.col("partition").isin(retired)) if retired else df
        return seed_df.unionByName(df) if _SEED_VERSION in write_ids else df

    def _matching(self, existing_df: DataFrame, batch: DataFrame) -> DataFrame:
        if self.fixed_partitions:
            partition_expr = F.expr(
                f"coalesce(string({self.partition_as or self.partition_by}), '')"
            )
            partition_values = batch.agg(F.collect_set(partition_expr)).first()[0]
            existing_df = existing_df.where(
                F.regexp_extract("partition", "/(.*)", 1).isin("", *partition_values)
            )
        return prefilter_by_keys(existing_df, batch, self.key).join(
            batch, list(self.key), "left_semi"
        )

    def _scan(self, write_ids: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, write string"
        schema += f", {self.partition_by} int" if self.partition_as else ""
        if not write_ids:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.format(self.file_format).schema(schema)
        reader = reader.options(**self.options, basePath=self.path)
        return reader.load([f"{self.path}/write={write_id}" for write_id in write_ids])

    def _write(
        self,
        df: DataFrame,
        label: str | None,
        after: int | None,
        replaces: bool = False,
        retired: Sequence[str] = (),
    ) -> None:
        if label is not None and not _LABEL.fullmatch(label):
            raise InvalidParameter(
                f"a label is made of letters, digits and _.- but got {label!r}"
            )
        next_version = 1 + (self.version() if after is None else after)
        if self.has_write(label):
            return
        write_id = f"{next_version:09d}-{new_label()}"
        writer = (
            self._laid_out(df).write.format(self.file_format).options(**self.options)
        )
        writer.save(f"{self.path}/write={write_id}", partitionBy=self.partition_by)
        names = Folder(self.spark, f"{self.path}/write={write_id}").names()
        num_partitions = sum("=" in name for name in names) if self.partition_by else 1
        commit = Commit(
            write_id, label or new_label(), num_partitions, replaces, sorted(retired)
        )
        self._commits.add(next_version, commit)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        df = df.selectExpr(*map(self._stored_column, self._fields))
        if self.partition_as:
            df = df.selectExpr("*", f"int({self.partition_as}) {self.partition_by}")
        if self.partition_by:
            df = self._cluster(df).sortWithinPartitions(
                self.partition_by, *self.sort_by
            )
        if self.numbered:
            df = df.withColumn("row_id", F.coalesce("row_id", next_row_id(self.read())))
        return df

    def _cluster(self, df: DataFrame) -> DataFrame:
        """Repartition to one file per small partition. Rebalancing splits large partitions."""
        if is_small_input(df):
            return repartition_if_small(df, self.partition_by)
        return df.hint("rebalance", self.partition_by)

    def _stored_column(self, column: StructField) -> str:
        expr = f"cast({column.name} as {column.dataType.simpleString()})"
        if column.name in self.required:
            expr = f"coalesce({expr}, raise_error('{column.name} must not be null'))"
        return f"{expr} as {column.name}"

    def _leave_schema_file(self) -> None:
        """Ensure a zero-row Parquet file exists so Spark SQL can infer an empty table's schema."""
        partition = (
            f"{self.partition_by}=__HIVE_DEFAULT_PARTITION__/"
            if self.partition_by
            else ""
        )
        name = f"write=-schema/{partition}no-rows.parquet"
        if not self._folder.holds(name):
            sink = pa.BufferOutputStream()
            pq.write_table(to_arrow_schema(self._fields).empty_table(), sink)
            self._folder.write(name, sink.getvalue().to_pybytes())
