"""DataFrame helpers shared by the corpus operators."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.relational.joins import split_by_keys
from postmart.relational.sizes import IntSetting
from postmart.storage.scratch import ScratchTable, write_scratch_table

# Broadcast threshold for per-document findings, in uncompressed bytes.
FINDINGS_BYTES = IntSetting("spark.postmart.findingsBytes", 32 * 2**20)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small row groups keep reader memory low, even with megabyte-sized values.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def checkpoint(df: DataFrame, **metrics: Column) -> ScratchTable:
    """Write ``df`` to shared scratch storage and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return write_scratch_table(df, _PARQUET_OPTIONS, **metrics)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_as_bytes(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_variant() -> Column:
    """Return a hash that distinguishes rows with the same doc_id but different text."""
    return F.hash(text_or_empty())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select doc_id, variant and the text cast to binary."""
    return docs.select(
        doc_id(), text_variant().alias("variant"), text_as_bytes().alias("text")
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply ``select_keyed_texts`` to the rows with a non-null doc_id."""
    return select_keyed_texts(docs.filter(F.col("doc_id").isNotNull()))


def checkpoint_findings(findings: DataFrame, **metrics: Column) -> ScratchTable:
    """Checkpoint ``findings`` and record their uncompressed size for ``join_findings``."""
    size_bytes = F.sum(F.octet_length(F.to_json(F.struct(*findings.columns))))
    return checkpoint(findings, plain_bytes=F.coalesce(size_bytes, F.lit(0)), **metrics)


def join_findings(docs: DataFrame, findings: ScratchTable) -> tuple[DataFrame, str]:
    """Left join ``docs`` to ``findings`` on doc_id and variant.

    Returns the joined DataFrame and the name of the findings struct column, generated to avoid
    collisions. Findings up to ``FINDINGS_BYTES`` are broadcast to avoid shuffling text.
    Above that, a Bloom filter lets documents without findings bypass the shuffle.
    """
    struct_col = f"found_{uuid4().hex}"
    join_key = f"id_{uuid4().hex}"
    packed = findings.rows.select(F.struct("*").alias(struct_col))
    keyed = docs.withColumn(join_key, doc_id())
    condition = F.col(join_key).eqNullSafe(F.col(struct_col)["doc_id"]) & (
        text_variant() == F.col(struct_col)["variant"]
    )
    if findings.measures["plain_bytes"] <= FINDINGS_BYTES.of(docs.sparkSession):
        return (
            keyed.join(F.broadcast(packed), condition, "left").drop(join_key),
            struct_col,
        )
    candidates, unmatched = split_by_keys(
        keyed, findings.rows.select(doc_id().alias(join_key)), [join_key]
    )
    joined = candidates.join(packed.hint("merge"), condition, "left")
    return (
        joined.union(unmatched.withColumn(struct_col, F.lit(None))).drop(join_key),
        struct_col,
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose doc_id and variant appear in ``rejected``."""
    joined, struct_col = join_findings(
        docs, checkpoint_findings(rejected.select("doc_id", "variant").distinct())
    )
    return joined.filter(F.col(struct_col).isNull()).drop(struct_col)
