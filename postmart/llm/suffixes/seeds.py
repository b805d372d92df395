"""Prefilter that keeps only text that may be repeated in another document.

A window's seed is the minimum hash of its fixed-length substrings (a minimiser), so it depends
only on the window's bytes. A run is a sequence of consecutive windows with the same seed. Only a
four-byte tag is shuffled per run; a tag collision just produces a false positive.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from postmart.llm.arrays import (
    to_binary_array,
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
    serialize_block,
    slice_pieces,
    select_pieces,
    store_blocks,
    unpack,
)
from postmart.storage.scratch import ScratchTable

# Target number of seeds counted in each bucket.
_SEEDS_PER_BUCKET = 2**20

# Hash windows in batches small enough to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 2**14

_HALF_WORD_BITS = np.uint64(32)


class SeedConfig(NamedTuple):
    """Window and seed lengths in bytes; the seed length must be a multiple of 8. Shorter seeds
    give fewer, longer runs, while longer seeds give fewer false positives."""

    window: int
    seed: int

    @property
    def longest_run(self) -> int:
        """Number of bytes spanned by all windows that contain one occurrence of a seed."""
        return 2 * self.window - self.seed

    @property
    def windows_per_run(self) -> float:
        """Mean number of consecutive windows with the same seed in non-periodic text."""
        return (self.window - self.seed + 2) / 2


def find_shared_runs(blocks: ScratchTable, mesh: SeedConfig) -> ScratchTable:
    """Return blocks of the runs whose seed may occur in more than one document."""
    blocks_df = blocks.rows.filter("NOT repeated").select("block", "payload")
    estimated_seeds = int(blocks.measures["n_bytes"] / mesh.windows_per_run)
    buckets = max(
        get_shuffle_partitions(blocks_df), estimated_seeds // _SEEDS_PER_BUCKET
    )
    tags_df = blocks_df.mapInArrow(
        partial(_bucket_seeds, mesh, buckets), "bucket long, block long, tags binary"
    )
    # Checkpoint the flags so the tag shuffle data is freed before the text is shuffled.
    shared_flags = checkpoint(
        tags_df.groupBy("bucket").applyInArrow(
            _flag_shared_seeds, "bucket long, block long, shared binary"
        )
    )
    cogrouped = blocks_df.groupBy("block").cogroup(shared_flags.rows.groupBy("block"))
    runs = store_blocks(
        cogrouped.applyInArrow(
            partial(_filter_shared_runs, mesh, buckets), BLOCK_SCHEMA
        )
    )
    shared_flags.release()
    return runs


def _bucket_seeds(
    mesh: SeedConfig, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct seeds, grouped into one row per bucket."""
    for batch in batches:
        for block, payload in zip(batch["block"].to_pylist(), batch["payload"]):
            seeds = np.sort(_split_seed_runs(unpack(payload), mesh, buckets)[1])
            seeds = seeds[run_offsets(seeds)[:-1]]
            bucket_ids = (seeds >> _HALF_WORD_BITS).astype(np.int64)
            offsets = run_offsets(bucket_ids)
            columns = {
                "bucket": bucket_ids[offsets[:-1]],
                "block": np.full(len(offsets) - 1, block),
            }
            yield pa.record_batch(
                {**columns, "tags": to_binary_array(seeds.astype("<u4"), offsets)}
            )


def _flag_shared_seeds(rows: pa.Table) -> pa.Table:
    """For each block in this bucket, flag the seeds that also occur in another block."""
    data, offsets = flatten_bytes(rows["tags"].combine_chunks())
    tags = data.view("<u4")
    order = np.argsort(tags)
    is_shared = np.zeros(len(tags), bool)
    counts = np.diff(run_offsets(tags[order]))
    is_shared[order] = np.repeat(counts > 1, counts)
    flags_per_block = to_binary_array(is_shared, offsets // tags.itemsize)
    return rows.select(["bucket", "block"]).append_column("shared", flags_per_block)


def _filter_shared_runs(
    mesh: SeedConfig, buckets: int, block: pa.Table, elsewhere: pa.Table
) -> pa.Table:
    runs, seeds = _split_seed_runs(unpack(block["payload"][0]), mesh, buckets)
    order = np.argsort(seeds)
    offsets = run_offsets(seeds[order])
    doc_ids = runs.doc_ids[order]
    is_shared = np.minimum.reduceat(doc_ids, offsets[:-1]) < np.maximum.reduceat(
        doc_ids, offsets[:-1]
    )
    is_shared |= flatten_bytes(elsewhere.sort_by("bucket")["shared"].combine_chunks())[
        0
    ].view(bool)
    shared_indices = np.sort(order[np.repeat(is_shared, np.diff(offsets))])
    return pa.Table.from_batches(
        serialize_block(select_pieces(runs, shared_indices)), BLOCK_ARROW_SCHEMA
    )


def _split_seed_runs(
    pieces: Pieces, mesh: SeedConfig, buckets: int
) -> tuple[Pieces, np.ndarray]:
    """Return the pieces split into runs, and each run's seed packed as bucket ID and 32-bit tag."""
    data = pieces.data
    ends = pieces.starts + pieces.lengths
    window = mesh.window
    batch_starts = range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE)
    seeds = np.concatenate(
        [
            _window_seeds(data[start : start + _WINDOW_BATCH_SIZE + window - 1], mesh)
            for start in batch_starts
        ]
    )
    is_boundary = np.ones(len(seeds) + 1, bool)
    is_boundary[1:-1] = seeds[1:] != seeds[:-1]
    is_boundary[pieces.starts] = is_boundary[ends - window + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    piece_indices = np.searchsorted(pieces.starts, boundaries[:-1], "right") - 1
    window_counts = np.where(
        boundaries[:-1] + window <= ends[piece_indices], np.diff(boundaries), 0
    )

    # Periodic text can keep the same seed indefinitely, so split runs at the usual maximum length.
    max_windows = mesh.longest_run - window + 1
    run_indices, chunk_indices = ragged_indices(-(-window_counts // max_windows))
    starts = boundaries[run_indices] + chunk_indices * max_windows
    lengths = (
        np.minimum(
            window_counts[run_indices] - chunk_indices * max_windows, max_windows
        )
        + window
        - 1
    )
    hashes = mix_hashes(mix_hashes(seeds[starts]))
    bucket_ids = (hashes >> _HALF_WORD_BITS) * np.uint64(buckets) >> _HALF_WORD_BITS
    runs = slice_pieces(
        pieces,
        piece_indices[run_indices],
        starts - pieces.starts[piece_indices[run_indices]],
        lengths,
    )
    return runs, bucket_ids << _HALF_WORD_BITS | hashes.astype(np.uint32)


def _window_seeds(data: np.ndarray, mesh: SeedConfig) -> np.ndarray:
    window, seed_bytes = mesh
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    hashes = np.zeros(len(data) - seed_bytes + 1, np.uint64)
    for offset in range(0, seed_bytes, 8):
        hashes = mix_hashes(hashes + words[offset : offset + len(hashes)])
    n_covered = 1
    n_positions = window - seed_bytes + 1
    while n_covered < n_positions:
        step = min(n_covered, n_positions - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes
