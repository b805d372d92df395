"""Vectorized word splitting and encoding. Words are delimited by ASCII whitespace."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postmart.llm.arrays import (
    sizes_to_offsets,
    byte_lengths,
    concat_ranges,
    row_sums,
    iter_text_batches,
)

# Cache size above which an encoder evicts infrequent words. Most words occur only once.
_MAX_CACHE_BYTES = 16 * 2**20

# Overhead per cache entry, excluding the word and its codes: offset, size and usage count.
_ENTRY_BYTES = 16

_DECAY_FACTOR = 0.8
_SLAB_BYTES = 2**20

# Maps a list of words to their concatenated codes and the number of codes per word.
EncodeFn = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class IndexedWords(NamedTuple):
    """Dictionary-encoded words: distinct values, one index per word, and per-text offsets."""

    distinct: pa.Array
    indexes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split binary texts into a flat array of words and per-text offsets into that array."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = word_lists.flatten().view(pa.binary())
    non_empty = byte_lengths(words) > 0
    return (
        words.filter(non_empty),
        sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def index_words(texts: pa.Array) -> IndexedWords:
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return IndexedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


class WordEncoder:
    """Encodes texts word by word, keeping the codes of frequent words in a bounded cache."""

    def __init__(self, encode_fn: EncodeFn, dtype: type):
        self._encode, self._dtype = encode_fn, dtype
        self._words = pa.array([], pa.binary())
        self._codes = np.empty(0, dtype)
        self._sizes = np.empty(0, np.int64)
        self._uses = np.empty(0, np.float32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated codes of all words and per-text offsets into them."""
        codes = [np.empty(0, self._dtype)]
        sizes = [np.empty(0, np.int64)]
        for batch in iter_text_batches(texts, _SLAB_BYTES):
            words = index_words(batch)
            cache_indices = self._entries(words.distinct)[words.indexes]
            codes.append(self._codes_of(cache_indices))
            sizes.append(row_sums(self._sizes[cache_indices], words.bounds))
        # Arrow's pool retains freed memory, and workers are reused across tasks.
        pa.default_memory_pool().release_unused()
        return np.concatenate(codes), sizes_to_offsets(np.concatenate(sizes))

    def _entries(self, words: pa.Array) -> np.ndarray:
        cache_arrays = (self._words, self._codes, self._sizes, self._uses)
        if sum(array.nbytes for array in cache_arrays) > _MAX_CACHE_BYTES:
            self._forget_rare()
        cache_indices = np.full(len(words), -1)
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        is_miss = cache_indices < 0
        if is_miss.any():
            new_words = words.filter(is_miss)
            codes, sizes = self._encode(
                [word.decode(errors="replace") for word in as_list(new_words)]
            )
            cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
            self._codes = np.concatenate([self._codes, codes.astype(self._dtype)])
            self._sizes = np.concatenate([self._sizes, sizes])
            self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[cache_indices] += 1
        return cache_indices

    def _codes_of(self, indices: np.ndarray) -> np.ndarray:
        return self._codes[
            concat_ranges(sizes_to_offsets(self._sizes)[indices], self._sizes[indices])
        ]

    def _forget_rare(self) -> None:
        """Evict the least frequently used words until the cache is at most half full.

        Usage counts decay on each eviction so that new words can displace old ones.
        """
        entry_bytes = (
            byte_lengths(self._words)
            + self._sizes * self._codes.itemsize
            + _ENTRY_BYTES
        )
        ranked = np.argsort(self._uses, kind="stable")[::-1]
        retained = ranked[np.cumsum(entry_bytes[ranked]) <= _MAX_CACHE_BYTES // 2]
        self._words, self._codes = self._words.take(retained), self._codes_of(retained)
        self._sizes, self._uses = (
            self._sizes[retained],
            self._uses[retained] * _DECAY_FACTOR,
        )


def as_list(texts: pa.Array) -> list:
    """Convert an Arrow array to a list, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()
