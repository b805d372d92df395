"""Joins that broadcast a side when it fits the size limits, and salt hot keys otherwise."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.relational.sizes import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    fits_broadcast,
    is_small_input,
    estimate_size_bytes,
)

# Number of hash buckets used to detect key skew before a shuffle. A bucket is hot if its row count
# exceeds both the per-task limit and several times the bucket average.
KEY_BUCKETS = 2**16
_SKEW_FACTOR = 4

# Maximum number of 64-bit words in the Bloom filter that prefilters a table by a batch's keys.
_BLOOM_FILTER_SIZE = 2**20


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    salt_counts: dict[int, int] | None = None,
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension with few rows per key.

    A small dimension is broadcast to avoid shuffling the facts. Otherwise the facts' join keys
    are counted, which scans those columns, and hot keys are salted in proportion to their row
    counts. ``how`` is inner, left, left_semi or left_anti. To join the same facts repeatedly,
    call ``compute_salt_counts`` once and pass the result as ``salt_counts``.
    """
    on = list(on)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), on, how)
    salt_counts = compute_salt_counts(facts, on) if salt_counts is None else salt_counts
    if not salt_counts:
        return facts.join(dimension, on, how)
    return _salted_join(facts, dimension, on, how, salt_counts)


def skew_aware_left_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join two DataFrames, handling key skew on either side.

    Adaptive query execution cannot split the right side of a left outer join. If that side is
    skewed, matched rows come from a salted inner join and unmatched rows from an anti join.
    """
    on = list(on)
    salt_counts = compute_salt_counts(right, on)
    if not salt_counts:
        return lookup_join(left, right, on, "left")
    unmatched = lookup_join(left, right.select(*on).distinct(), on, "left_anti")
    matched = _salted_join(right, left, on, "inner", salt_counts)
    return unmatched.unionByName(matched, allowMissingColumns=True)


def prefilter_by_keys(
    existing: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter out most rows of ``existing`` that have no matching key in ``batch``.

    Joining a batch to a large table would shuffle the whole table. Prefiltering reduces that
    to a scan. Small tables are returned unchanged.
    """
    if estimate_size_bytes(existing) <= BROADCAST_BYTES.of(existing.sparkSession):
        return existing
    return split_by_keys(existing, batch, key)[0]


def split_by_keys(
    existing: DataFrame, batch: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing`` into rows whose key may be in ``batch`` and rows whose key cannot be.

    Broadcasts a bounded-size Bloom filter of the batch's keys, so neither output is shuffled.
    The false positive rate is about 7% for a batch of ten million keys. Null is treated as a
    regular key value.
    """
    key_hash = _key_hash(key)
    word_index = F.shiftrightunsigned(key_hash, 12) % _BLOOM_FILTER_SIZE

    def build_bit_mask(shift: int) -> Column:
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)

    mask = build_bit_mask(0).bitwiseOR(build_bit_mask(6))
    bitset = batch.groupBy(word_index.alias("_cell")).agg(F.bit_or(mask).alias("_bits"))
    may_match = (word_index == bitset["_cell"]) & (
        bitset["_bits"].bitwiseAND(mask) == mask
    )
    bloom = F.broadcast(bitset)
    return existing.join(bloom, may_match, "left_semi"), existing.join(
        bloom, may_match, "left_anti"
    )


def _key_hash(key: Sequence[str]) -> Column:
    """Hash the key columns as strings, so equal int and bigint values get the same hash."""
    return F.xxhash64(*[F.col(name).cast("string") for name in key])


def _bucket(key: Sequence[str]) -> Column:
    return F.pmod(_key_hash(key), KEY_BUCKETS)


def compute_salt_counts(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Return the number of salts for each hot bucket, with at most ``KEY_BUCKETS`` entries."""
    if df.isStreaming or is_small_input(df):
        return {}
    bucket_size = F.col("count")
    rows_per_task = ROWS_PER_TASK.of(df.sparkSession)
    oversized = F.collect_list(
        F.when(bucket_size > rows_per_task, F.struct("bucket", bucket_size))
    )
    bucket_counts = df.groupBy(_bucket(on).alias("bucket")).count()
    total_rows, candidates = bucket_counts.agg(F.sum(bucket_size), oversized).first()
    threshold = max(rows_per_task, _SKEW_FACTOR * (total_rows or 0) / KEY_BUCKETS)
    return {
        bucket: math.ceil(count / threshold)
        for bucket, count in candidates
        if count > threshold
    }


def _salted_join(
    skewed: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str,
    salt_counts: dict[int, int],
) -> DataFrame:
    """Join by salting the hot buckets of ``skewed`` and replicating those of ``lookup``.

    Salting by partition id spreads even exact duplicate rows across tasks.
    """
    hot_buckets = pa.table(
        {"_bucket": list(salt_counts), "_salts": list(salt_counts.values())}
    )
    hot_buckets = F.broadcast(skewed.sparkSession.createDataFrame(hot_buckets))
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        bucketed = df.withColumn("_bucket", _bucket(on)).join(
            hot_buckets, "_bucket", "left"
        )
        return bucketed.withColumn("_salt", salt).drop("_bucket", "_salts")

    salted = add_salt(skewed, F.spark_partition_id() % num_salts)
    replicated = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")
