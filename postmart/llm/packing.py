"""Pack tokenised examples into training sequences using vector bin packing.

A sequence has three limits: tokens, segments and loss tokens. Sequences are filled one at a time
with the dot-product heuristic (Panigrahy et al., 2011): among the pieces that still fit, pick the
one whose demand vector has the largest dot product with the remaining capacity.

Each task tokenises and packs its own partition in pools of bounded size, so neither texts nor
tokens are shuffled. The result depends on how the input is partitioned, but not on row order.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postmart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    byte_lengths,
    iter_chunk_ranges,
    ragged_indices,
    concat_ranges,
    row_sums,
    split_batches,
)
from postmart.llm.frames import text_as_bytes, doc_id
from postmart.llm.words import WordEncoder, as_list

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary, "
    "sequence_id long, offset long"
)

# A pool is packed once it holds this many pieces or tokens.
_POOL_PIECES = 4096
_POOL_TOKENS = 4 * 2**20

# Pieces in the least-filled sequences carry over to the next pool, up to this fraction of the pool.
_CARRYOVER_FRACTION = 0.1

_WORDS_PER_CALL = 64
_MAX_BATCH_BYTES = 4 * 2**20
_OUTPUT_BYTES = 4 * 2**20

TokenizeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit of a sequence must be at least 1")


@dataclass(frozen=True)
class TokenizerConfig:
    """Path to a ``tokenizers`` file (only needed on the driver) and the EOS token id.

    Set ``by_word`` for a tokenizer that drops whitespace and never merges across it. Each
    distinct word is then encoded once per worker, which is several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


def pack_examples(
    docs: DataFrame,
    vocabulary: TokenizerConfig,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
) -> DataFrame:
    """Tokenise and pack examples, returning one row per piece with its position in a sequence.

    An example consists of the tokens of the optional ``prompt`` column, the text tokens and EOS.
    Prompt tokens are excluded from the loss. An example is split into several pieces only if it
    exceeds a limit on its own.

    Output columns:
        doc_id: Id of the source document.
        start: Token offset of the piece within its example.
        length: Number of tokens in the piece.
        loss_tokens: Number of trailing tokens in the piece that contribute to the loss.
        doc_tokens: Number of tokens in the whole example.
        ids: Token ids as little-endian 32-bit integers.
        sequence_id: Id of the sequence; unique but not consecutive.
        offset: Token offset within the sequence; pieces are contiguous from 0.

    A null or empty text contributes only the EOS token. Every row is a separate example,
    including duplicates and rows with a null doc_id.
    """
    tokenizer_json = Tokenizer.from_file(vocabulary.path).to_str()
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    examples_df = docs.select(
        doc_id(),
        (text_as_bytes(prompt) if prompt else F.lit(b"")).alias("prompt"),
        text_as_bytes().alias("text"),
    )
    # Sort for determinism, so that a retried task builds the same sequences.
    sorted_df = examples_df.sortWithinPartitions("doc_id", "prompt", "text")
    with_partition_df = sorted_df.withColumn("partition", F.spark_partition_id())
    return with_partition_df.mapInArrow(
        partial(_pack_partition, tokenizer_broadcast, vocabulary, limits), _PIECE_SCHEMA
    )


def pack_bins(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins, returning item indices in placement order and bin offsets into them.

    ``demands`` has a row per resource and a column per item. Each resource is weighted by its
    total demand relative to capacity, so the scarcest resource has the most influence.

    The dot product favours large items and would leave the last bins full of tiny ones. To avoid
    this, items are grouped by dominant resource, and each pick comes from the group with the
    lowest fraction of its volume packed.
    """
    relative_demands = demands / capacity[:, None]
    weighted_demands = (
        relative_demands * (relative_demands.sum(axis=1) / capacity)[:, None]
    )
    min_demand = demands.min(axis=1)
    needs_own_bin = (demands + min_demand[:, None] > capacity[:, None]).any(axis=0)
    order = np.flatnonzero(needs_own_bin).tolist()
    is_pending = ~needs_own_bin
    bin_offsets = list(range(len(order) + 1))
    groups = relative_demands.argmax(axis=0)
    volumes = relative_demands.max(axis=0)
    group_totals = np.bincount(groups, volumes * is_pending)
    group_progress = np.zeros(len(capacity))
    while is_pending.any():
        remaining_capacity = capacity.copy()
        feasible = np.flatnonzero(is_pending)
        while len(feasible):
            feasible_progress = group_progress[groups[feasible]]
            candidates = feasible[feasible_progress == feasible_progress.min()]
            best = candidates[
                np.argmax(
                    remaining_capacity @ weighted_demands.take(candidates, axis=1)
                )
            ]
            order.append(best)
            group_progress[groups[best]] += volumes[best] / group_totals[groups[best]]
            is_pending[best] = False
            remaining_capacity -= demands[:, best]
            feasible = np.flatnonzero(
                is_pending & (demands <= remaining_capacity[:, None]).all(axis=0)
            )
        bin_offsets.append(len(order))
    return np.array(order), np.array(bin_offsets)


def _pack_partition(
    shared: Broadcast,
    vocabulary: TokenizerConfig,
    limits: SequenceLimits,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    next_id, pool = 0, []
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        if not pool:
            next_id = batch["partition"][0].as_py() << 32
        n_tokens = sum(pieces["length"].to_numpy().sum() for pieces in pool)
        if sum(map(len, pool)) >= _POOL_PIECES or n_tokens >= _POOL_TOKENS:
            packed, carryover, next_id = _pack_pool(
                pool, limits, next_id, _CARRYOVER_FRACTION
            )
            yield from packed
            pool = [carryover]
        tokenize = _get_tokenizer(shared.value, vocabulary.by_word)
        pool.append(_pieces(batch, tokenize, vocabulary.end_id, limits))
    if pool:
        yield from _pack_pool(pool, limits, next_id, 0.0)[0]


def _pack_pool(
    piece_batches: list[pa.RecordBatch],
    limits: SequenceLimits,
    first_id: int,
    carryover_fraction: float,
) -> tuple[Iterator[pa.RecordBatch], pa.RecordBatch, int]:
    """Pack a pool and return the packed pieces, the carryover pieces and the next sequence id."""
    pool = pa.concat_batches(piece_batches)
    lengths = pool["length"].to_numpy()
    demands = np.stack([lengths, np.ones_like(lengths), pool["loss_tokens"].to_numpy()])
    order, bin_offsets = pack_bins(
        demands, np.array([limits.tokens, limits.segments, limits.loss_tokens])
    )
    piece_counts = np.diff(bin_offsets)
    bins_by_fill = np.argsort(row_sums(lengths[order], bin_offsets), kind="stable")
    is_closed = np.ones(len(piece_counts), bool)
    is_closed[
        bins_by_fill[
            np.cumsum(piece_counts[bins_by_fill]) <= carryover_fraction * len(pool)
        ]
    ] = False

    bin_idx, _ = ragged_indices(piece_counts)
    token_offsets = sizes_to_offsets(lengths[order])
    is_packed = is_closed[bin_idx]
    piece_offsets = (token_offsets[:-1] - token_offsets[bin_offsets[bin_idx]])[
        is_packed
    ]
    sequence_ids = first_id + sizes_to_offsets(is_closed)[bin_idx[is_packed]]
    packed_indices = order[is_packed]
    packed = (
        pool.take(packed_indices[start:end])
        .append_column("sequence_id", pa.array(sequence_ids[start:end]))
        .append_column("offset", pa.array(piece_offsets[start:end]))
        for start, end in iter_chunk_ranges(
            byte_lengths(pool["ids"])[packed_indices], _OUTPUT_BYTES
        )
    )
    return packed, pool.take(order[~is_packed]), first_id + int(is_closed.sum())


def _pieces(
    batch: pa.RecordBatch, tokenize: TokenizeFn, end_id: int, limits: SequenceLimits
) -> pa.RecordBatch:
    """Tokenise a batch of examples and split them into pieces that each fit an empty sequence."""
    prompts_and_texts = pa.concat_arrays([batch["prompt"], batch["text"]])
    token_ids, token_offsets = tokenize(prompts_and_texts)
    prompt_lengths, text_lengths = np.diff(token_offsets).reshape(2, -1)
    example_lengths = prompt_lengths + text_lengths + 1
    example_offsets = sizes_to_offsets(example_lengths)
    input_ids = np.full(example_offsets[-1], end_id, "<u4")
    input_ids[
        concat_ranges(
            np.concatenate(
                [example_offsets[:-1], example_offsets[:-1] + prompt_lengths]
            ),
            np.diff(token_offsets),
        )
    ] = token_ids

    pieces = []
    for row_idx, (prompt_length, example_length) in enumerate(
        zip(prompt_lengths.tolist(), example_lengths.tolist())
    ):
        start = 0
        while start < example_length:
            end = min(
                example_length,
                start + limits.tokens,
                max(start, prompt_length) + limits.loss_tokens,
            )
            pieces.append(
                (row_idx, start, end - start, max(0, end - max(start, prompt_length)))
            )
            start = end
    row_indices, starts, lengths, loss_token_counts = np.array(pieces, np.int64).T
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": starts,
            "length": lengths,
            "loss_tokens": loss_token_counts,
            "doc_tokens": example_lengths[row_indices],
            "ids": to_binary_array(input_ids, sizes_to_offsets(lengths)),
        }
    )


def _get_tokenizer(shared: dict, by_word: bool) -> TokenizeFn:
    """Return the tokenize function, cached in the broadcast value. That value outlives a task, so
    each worker loads the tokenizer once and reuses its cache of encoded words."""
    if "tokenize" not in shared:
        tokenizer = Tokenizer.from_str(shared["definition"])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if by_word:
            shared["tokenize"] = WordEncoder(
                partial(_encode_words, tokenizer), np.uint32
            )
        else:
            shared["tokenize"] = partial(_encode_texts, tokenizer)
    return shared["tokenize"]


def _encode_words(
    tokenizer: Tokenizer, words: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words in space-joined chunks, which costs half as much as one call per word."""
    word_offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
    token_ids, token_starts = [], []
    for start in range(0, len(words), _WORDS_PER_CALL):
        chunk = " ".join(words[start : start + _WORDS_PER_CALL])
        encoding = tokenizer.encode(chunk, add_special_tokens=False)
        token_ids.append(np.array(encoding.ids, np.uint32))
        token_starts.append(
            word_offsets[start]
            + np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        )
    word_indices = (
        np.searchsorted(word_offsets, np.concatenate(token_starts), "right") - 1
    )
    return np.concatenate(token_ids), np.bincount(word_indices, minlength=len(words))


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    decoded = (text.decode(errors="replace") for text in as_list(texts))
    token_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in decoded
    ]
    token_counts = np.array([len(row) for row in token_ids], np.int64)
    return np.fromiter(chain.from_iterable(token_ids), np.uint32), sizes_to_offsets(
        token_counts
    )
