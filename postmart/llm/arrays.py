"""Vectorized helpers for batches of texts, stored as flat NumPy arrays with row offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate batch size in bytes. Texts are never split, so a long text can exceed it.
MAX_BATCH_BYTES = 2 * 2**20

# Odd hash multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and within-row position of each element, given the row sizes."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        row_indices,
        np.arange(len(row_indices)) - sizes_to_offsets(sizes)[row_indices],
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row's values, or zero for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def iter_chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Iterate over row ranges whose total size, excluding the last row, is below ``limit``."""
    return pairwise(run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist())


def iter_text_batches(
    texts: pa.Array, limit: int = MAX_BATCH_BYTES
) -> Iterator[pa.Array]:
    for start, end in iter_chunk_ranges(byte_lengths(texts), limit):
        yield texts[start:end]


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of about ``limit`` bytes of ``text``."""
    for batch in batches:
        for start, end in iter_chunk_ranges(byte_lengths(batch["text"]), limit):
            yield batch[start:end]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte array and row offsets for ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array containing the raw bytes of each row of a flat array."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix so that both output halves depend on all input bits."""
    mixed = hashes * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    return mixed


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of the sliding window of ``size`` values starting at each position."""
    hashes = mix_hashes(values.astype(np.uint64) + np.uint64(size))
    for shift in range(1, min(size, len(values))):
        hashes[:-shift] += values[shift:]
        hashes = mix_hashes(hashes)
    return hashes


def valid_window_mask(offsets: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``size`` fits within its row."""
    mask = np.ones(offsets[-1], bool)
    tail_sizes = np.minimum(np.diff(offsets), size - 1)
    mask[concat_ranges(offsets[1:] - tail_sizes, tail_sizes)] = False
    return mask
