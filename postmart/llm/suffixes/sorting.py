"""Distributed suffix sort using sampled splitters, range partitioning and multikey quicksort.

Suffixes are ordered by prefix and then by doc_id to avoid skew: a string found in a third of all
documents is spread across many buckets. Each splitter is itself a suffix, the last in its bucket,
so sorting a copy of it with the next bucket detects matches across the boundary.

Records are many times larger than the text they represent. Ranges are therefore sorted in
sequential passes, and each pass keeps only the indices of the repeated suffixes.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame

from postmart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    mix_hashes,
    ragged_indices,
    run_offsets,
)
from postmart.llm.frames import checkpoint, get_shuffle_partitions
from postmart.llm.suffixes.blocks import (
    BLOCK_SCHEMA,
    BLOCK_ARROW_SCHEMA,
    Pieces,
    merge_pieces,
    serialize_block,
    slice_pieces,
    select_pieces,
    store_blocks,
    unpack,
)
from postmart.llm.words import as_list
from postmart.relational.sizes import IntSetting
from postmart.storage.scratch import ScratchTable

# Target size of the records in each bucket, in bytes.
BUCKET_BYTES = IntSetting("spark.postmart.suffixBucketBytes", 8 * 2**20)

# Approximate size limit of the sample used to choose splitters. If the sample is too small to give
# every bucket its own range, each range is further sharded by a hash of the prefix.
SAMPLE_BYTES = IntSetting("spark.postmart.suffixSampleBytes", 64 * 2**20)

# Each pass shuffles this many bytes of records or the size of the corpus text, whichever is larger.
PASS_BYTES = IntSetting("spark.postmart.suffixPassBytes", 128 * 2**20)

# Each task buffers this many bytes of records before partitioning them, so that each bucket's chunk
# is large enough to compress well.
_DEALT_AT_ONCE = 16 * 2**20

_SAMPLES_PER_RANGE = 32
_RECORDS_AT_ONCE = 2**13
_SIGN = np.uint64(2**63)

# Location fields that follow the prefix in a record. Records compare bytewise through the doc_id.
_PLACE = np.dtype([("doc_id", ">u8"), ("block", "<i8"), ("number", "<i4")])
_UNORDERED_BYTES = 12


def sort_suffixes(
    blocks: ScratchTable, depth: int, window: int, corpus_bytes: int, keep_firsts: bool
) -> ScratchTable:
    """Return blocks of suffixes that share a ``depth``-byte prefix with one in an earlier document.

    Each piece contributes its suffixes of at least ``depth`` bytes; a shorter piece contributes
    only itself. If ``keep_firsts`` is set, non-repeated suffixes are returned too. All suffixes are
    truncated to ``depth`` and merged where their windows are consecutive.
    """
    blocks_df = blocks.rows.select("block", "payload")
    spark = blocks.rows.sparkSession
    n_pieces = blocks.measures["n_pieces"]
    n_bytes = blocks.measures["n_bytes"]
    estimated_suffixes = max(1, n_pieces, n_bytes - n_pieces * (depth - 1))
    record_bytes = _record_size_bytes(depth)
    n_buckets = max(
        get_shuffle_partitions(blocks_df),
        estimated_suffixes * record_bytes // BUCKET_BYTES.of(spark),
    )
    n_ranges = max(
        1, min(n_buckets, SAMPLE_BYTES.of(spark) // (_SAMPLES_PER_RANGE * record_bytes))
    )

    rate = _SAMPLES_PER_RANGE * n_ranges / estimated_suffixes
    sample = blocks_df.mapInArrow(
        partial(_sample_suffixes, depth, rate), "records binary"
    ).toArrow()
    splitters = spark.sparkContext.broadcast(
        _choose_splitters(_decompress_records(sample, depth), n_ranges)
    )
    ranges = range(len(splitters.value) + 1)
    n_shards = math.ceil(n_buckets / n_ranges)
    n_passes = math.ceil(
        estimated_suffixes * record_bytes / max(corpus_bytes, PASS_BYTES.of(spark))
    )
    ranges_per_pass = math.ceil(len(ranges) / n_passes)
    pass_results = [
        _sort_ranges(
            blocks_df,
            depth,
            splitters,
            n_shards,
            ranges[start : start + ranges_per_pass],
        )
        for start in ranges[::ranges_per_pass]
    ]

    repeats_df = reduce(DataFrame.union, (result.rows for result in pass_results))
    cogrouped = blocks_df.groupBy("block").cogroup(repeats_df.groupBy("block"))
    output_blocks = store_blocks(
        cogrouped.applyInArrow(
            partial(_resolve_repeats, depth, window, keep_firsts), BLOCK_SCHEMA
        )
    )
    for result in pass_results:
        result.release()
    return output_blocks


def multikey_quicksort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of a matrix's rows and the offsets of the groups of equal rows.

    Uses three-way radix quicksort (Bentley and Sedgewick, 1997), partitioning all segments at the
    same recursion level together. Rows equal to their pivot advance to the next column.
    """
    n_rows, n_columns = keys.shape
    order = np.arange(n_rows)
    is_boundary = np.zeros(n_rows + 1, bool)
    is_boundary[[0, n_rows]] = True
    positions = np.arange(n_rows)
    rows = np.arange(n_rows)
    flat_keys = keys.ravel()
    sizes = np.array([n_rows])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while len(rows):
        values = flat_keys.take(rows * n_columns + np.repeat(depths, sizes))
        pivots = np.repeat(
            values[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)], sizes
        )
        segment_ids = np.repeat(np.arange(1, 3 * len(sizes), 3), sizes)
        segment_ids += (values > pivots).view(np.int8) - (values < pivots).view(np.int8)
        rows = rows[np.argsort(segment_ids, kind="stable")]
        order[positions] = rows
        sizes = np.bincount(segment_ids, minlength=3 * len(sizes))
        depths = (depths[:, None] + [0, 1, 0]).ravel()
        is_boundary[positions[sizes_to_offsets(sizes)[:-1][sizes > 0]]] = True
        is_unsorted = (sizes > 1) & (depths < n_columns)
        is_active = np.repeat(is_unsorted, sizes)
        positions = positions[is_active]
        rows = rows[is_active]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
    return order, np.flatnonzero(is_boundary)


def _sort_ranges(
    blocks_df: DataFrame, depth: int, splitters: Broadcast, n_shards: int, ranges: range
) -> ScratchTable:
    """Sort the given ranges and return the indices of repeated suffixes per bucket and block."""
    partition_suffixes = partial(
        _partition_suffixes, depth, splitters, n_shards, ranges
    )
    partitioned_df = blocks_df.mapInArrow(
        partition_suffixes, "range long, shard long, records binary"
    )

    def sort_bucket(bucket: pa.Table) -> pa.Table:
        return _sort_bucket(bucket, depth, splitters.value)

    buckets = partitioned_df.groupBy("range", "shard")
    return checkpoint(buckets.applyInArrow(sort_bucket, "block long, numbers binary"))


def _sample_suffixes(
    depth: int, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, suffixes in _iter_block_suffixes(batches, depth):
        sampled_indices = np.flatnonzero(
            np.random.default_rng(block).random(len(suffixes.starts)) < rate
        )
        if len(sampled_indices):
            yield pa.record_batch(
                {
                    "records": [
                        _compress_records(
                            _encode_records(suffixes, depth, block, sampled_indices)
                        )
                    ]
                }
            )


def _choose_splitters(sample: np.ndarray, n_ranges: int) -> np.ndarray:
    step = max(1, len(sample) // n_ranges)
    return sample[np.argsort(_sort_keys(sample))[step::step]]


def _partition_suffixes(
    depth: int,
    splitters: Broadcast,
    n_shards: int,
    wanted: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    splitter_keys = _sort_keys(splitters.value)
    prefix_bounds = [0, *_words(splitters.value)[:, 0].tolist(), 2**64 - 1]
    candidates = _iter_records_in_range(
        batches, depth, prefix_bounds[wanted.start], prefix_bounds[wanted.stop]
    )
    for records in _concat_batches(candidates):
        range_ids = np.searchsorted(splitter_keys, _sort_keys(records))
        shard_ids = mix_hashes(_words(records).sum(axis=1)) % np.uint64(n_shards)
        bucket_ids = range_ids * n_shards + shard_ids.astype(np.int64)
        selected_indices = np.flatnonzero(
            (wanted.start <= range_ids) & (range_ids < wanted.stop)
        )
        if not len(selected_indices):
            continue
        order = selected_indices[
            np.argsort(bucket_ids[selected_indices], kind="stable")
        ]
        offsets = run_offsets(bucket_ids[order])
        range_ids, shard_ids = np.divmod(bucket_ids[order[offsets[:-1]]], n_shards)
        chunks = [
            _compress_records(records.take(rows, axis=0))
            for rows in np.split(order, offsets[1:-1])
        ]
        yield pa.record_batch(
            {"range": range_ids, "shard": shard_ids, "records": chunks}
        )


def _sort_bucket(rows: pa.Table, depth: int, splitters: np.ndarray) -> pa.Table:
    bucket_records = _decompress_records(rows, depth)
    previous_splitter = splitters[: rows["range"][0].as_py()][-1:]
    records = np.concatenate([bucket_records, previous_splitter])
    order, group_offsets = multikey_quicksort(_words(records))
    doc_ids = _places(records)["doc_id"].astype(np.uint64)
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.repeat(
        np.minimum.reduceat(doc_ids[order], group_offsets[:-1]), np.diff(group_offsets)
    )
    is_repeated = (doc_ids > min_doc_ids)[: len(bucket_records)]
    block_ids, suffix_indices = (
        _places(bucket_records)[name][is_repeated] for name in ("block", "number")
    )
    block_order = np.argsort(block_ids, kind="stable")
    block_offsets = run_offsets(block_ids[block_order])
    indices_per_block = to_binary_array(suffix_indices[block_order], block_offsets)
    return pa.table(
        {
            "block": block_ids[block_order[block_offsets[:-1]]],
            "numbers": indices_per_block,
        }
    )


def _resolve_repeats(
    depth: int, window: int, keep_firsts: bool, block: pa.Table, repeats: pa.Table
) -> pa.Table:
    suffixes = _extract_suffixes(unpack(block["payload"][0]), depth)
    is_repeated = np.zeros(len(suffixes.starts), bool)
    is_repeated[flatten_bytes(repeats["numbers"].combine_chunks())[0].view("<i4")] = (
        True
    )
    batches = serialize_block(
        merge_pieces(select_pieces(suffixes, is_repeated), window), repeated=True
    )
    if keep_firsts:
        batches += serialize_block(
            merge_pieces(select_pieces(suffixes, ~is_repeated), window)
        )
    return pa.Table.from_batches(batches, BLOCK_ARROW_SCHEMA)


def _extract_suffixes(pieces: Pieces, depth: int) -> Pieces:
    piece_indices, relative_offsets = ragged_indices(
        np.maximum(pieces.lengths - depth + 1, 1)
    )
    return slice_pieces(
        pieces,
        piece_indices,
        relative_offsets,
        np.minimum(pieces.lengths, depth)[piece_indices],
    )


def _iter_block_suffixes(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[tuple[int, Pieces]]:
    for batch in batches:
        for block, payload in zip(batch["block"].to_pylist(), batch["payload"]):
            yield block, _extract_suffixes(unpack(payload), depth)


def _iter_records_in_range(
    batches: Iterator[pa.RecordBatch], depth: int, low: int, high: int
) -> Iterator[np.ndarray]:
    """Yield records for suffixes whose first eight bytes, read big-endian, are in [low, high]."""
    for block, suffixes in _iter_block_suffixes(batches, depth):
        words = np.ndarray(len(suffixes.data) - 7, ">u8", suffixes.data, strides=(1,))
        prefixes = words[suffixes.starts].astype(np.uint64)
        suffix_indices = np.flatnonzero((low <= prefixes) & (prefixes <= high))
        for start in range(0, len(suffix_indices), _RECORDS_AT_ONCE):
            yield _encode_records(
                suffixes, depth, block, suffix_indices[start : start + _RECORDS_AT_ONCE]
            )


def _concat_batches(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _DEALT_AT_ONCE:
            combined = np.concatenate(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield np.concatenate(buffer)


def _encode_records(
    suffixes: Pieces, depth: int, block: int, numbers: np.ndarray
) -> np.ndarray:
    """Encode suffixes as fixed-width byte rows: zero-padded prefix, prefix length and location."""
    key_bytes = _record_size_bytes(depth) - _PLACE.itemsize
    starts = suffixes.starts[numbers]
    lengths = suffixes.lengths[numbers]
    padded = np.pad(suffixes.data[starts[0] : starts[-1] + depth], (0, key_bytes))
    keys = np.lib.stride_tricks.sliding_window_view(padded, key_bytes)[
        starts - starts[0]
    ]
    keys *= np.tri(depth + 1, key_bytes, -1, bool).take(lengths, axis=0)
    keys.view(">u2")[:, -1] = lengths
    locations = np.empty(len(numbers), _PLACE)
    locations["doc_id"] = suffixes.doc_ids[numbers].view(np.uint64) ^ _SIGN
    locations["block"], locations["number"] = block, numbers
    return np.hstack([keys, locations[:, None].view(np.uint8)])


def _record_size_bytes(depth: int) -> int:
    return math.ceil((depth + 2) / 8) * 8 + _PLACE.itemsize


def _words(records: np.ndarray) -> np.ndarray:
    """Return each record's prefix as the 8-byte words that the quicksort compares."""
    return records[:, : -_PLACE.itemsize].view(">u8").astype(np.uint64)


def _places(records: np.ndarray) -> np.ndarray:
    return records[:, -_PLACE.itemsize :].view(_PLACE)[:, 0]


def _sort_keys(records: np.ndarray) -> np.ndarray:
    keys = np.ascontiguousarray(records[:, :-_UNORDERED_BYTES])
    return keys.view(f"S{keys.shape[1]}")[:, 0]


def _compress_records(records: np.ndarray) -> bytes:
    return zstandard.compress(records.tobytes(), 1)


def _decompress_records(rows: pa.Table, depth: int) -> np.ndarray:
    data = b"".join(map(zstandard.decompress, as_list(rows["records"])))
    return np.frombuffer(data, np.uint8).reshape(-1, _record_size_bytes(depth))
