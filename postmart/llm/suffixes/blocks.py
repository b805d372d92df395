"""Text pieces, stored and shuffled in compressed blocks to avoid per-row overhead.

A block keeps its pieces in text order and stores overlapping bytes only once. Blocks of pieces
already known to be repeated omit the text.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
    iter_chunk_ranges,
    ragged_indices,
    run_offsets,
    split_batches,
)
from postmart.llm.frames import checkpoint
from postmart.storage.scratch import ScratchTable

BLOCK_SCHEMA = "repeated boolean, n_pieces long, n_bytes long, payload binary"
BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "repeated": pa.bool_(),
        "n_pieces": pa.int64(),
        "n_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_BLOCK_BYTES = 2 * 2**20
_PIECE_WINDOWS = 2**16
_SPAN_SCHEMA = "doc_id long, variant int, spans array<int>"


class Pieces(NamedTuple):
    """Columnar text pieces: each piece's document, offset in that document, length and start in
    ``data``. Pieces may overlap, but never share a whole window."""

    doc_ids: np.ndarray
    variants: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    data: np.ndarray


def slice_pieces(
    pieces: Pieces,
    indices: np.ndarray,
    relative_offsets: np.ndarray,
    lengths: np.ndarray,
) -> Pieces:
    """Slice ``lengths`` bytes from the pieces at ``indices``, starting at ``relative_offsets``."""
    doc_ids, variants, offsets, _, starts, data = pieces
    return Pieces(
        doc_ids[indices],
        variants[indices],
        offsets[indices] + relative_offsets,
        lengths,
        starts[indices] + relative_offsets,
        data,
    )


def select_pieces(pieces: Pieces, selection: np.ndarray | slice) -> Pieces:
    return Pieces(*(column[selection] for column in pieces[:-1]), pieces.data)


def merge_pieces(pieces: Pieces, window: int) -> Pieces:
    """Merge adjacent pieces to cover the same windows with as few pieces as possible."""
    ends = pieces.starts + pieces.lengths
    is_boundary = np.ones(len(pieces.starts) + 1, bool)
    is_boundary[1:-1] = pieces.starts[1:] != ends[:-1] - window + 1
    first_pieces = select_pieces(pieces, is_boundary[:-1])
    return first_pieces._replace(lengths=ends[is_boundary[1:]] - first_pieces.starts)


def build_text_blocks(texts_df: DataFrame, window: int) -> ScratchTable:
    """Pack (doc_id, variant, text) rows into blocks, with every window in exactly one piece."""
    return store_blocks(
        texts_df.mapInArrow(partial(_chunk_texts, window), BLOCK_SCHEMA)
    )


def store_blocks(blocks_df: DataFrame) -> ScratchTable:
    """Assign block IDs and checkpoint, counting the pieces and bytes of blocks that hold text."""

    def sum_non_repeated(column: str):
        return F.coalesce(F.sum(F.when(~F.col("repeated"), F.col(column))), F.lit(0))

    with_id_df = blocks_df.withColumn("block", F.monotonically_increasing_id())
    return checkpoint(
        with_id_df,
        n_pieces=sum_non_repeated("n_pieces"),
        n_bytes=sum_non_repeated("n_bytes"),
    )


def serialize_block(pieces: Pieces, repeated: bool = False) -> list[pa.RecordBatch]:
    """Serialize ``pieces`` into a single block row, or return an empty list if there are none."""
    doc_ids, variants, offsets, lengths, starts, data = pieces
    if not len(starts):
        return []
    stored_lengths = np.minimum(
        lengths, np.diff(starts, append=starts[-1] + lengths[-1])
    )
    # Only the length varies between adjacent pieces, so the other columns compress very well.
    columns = [
        doc_ids,
        variants,
        offsets - sizes_to_offsets(stored_lengths)[:-1],
        lengths,
        lengths - stored_lengths,
    ]
    header = np.concatenate([[len(starts)], *columns], dtype="<i8").tobytes()
    text = b"" if repeated else _gather_bytes(data, starts, stored_lengths).tobytes()
    row = [repeated, len(starts), lengths.sum(), zstandard.compress(header + text, 1)]
    return [pa.record_batch([[value] for value in row], BLOCK_ARROW_SCHEMA)]


def unpack(payload: pa.Scalar) -> Pieces:
    decompressed = zstandard.decompress(payload.as_buffer())
    n_pieces = int.from_bytes(decompressed[:8], "little")
    header = np.frombuffer(decompressed, "<i8", 1 + 5 * n_pieces)
    doc_ids, variants, offset_deltas, lengths, overlaps = header[1:].reshape(
        5, n_pieces
    )
    starts = sizes_to_offsets(lengths - overlaps)[:-1]
    data = np.frombuffer(decompressed, np.uint8)[header.nbytes :]
    return Pieces(doc_ids, variants, starts + offset_deltas, lengths, starts, data)


def blocks_to_spans(blocks_df: DataFrame) -> DataFrame:
    """Return each document's doc_id, variant and the maximal spans covered by its pieces, as a
    flat list of alternating start and end offsets."""
    by_document = (
        blocks_df.select("payload")
        .mapInArrow(_extract_spans, _SPAN_SCHEMA)
        .groupBy("doc_id", "variant")
    )
    spans_df = by_document.agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return spans_df.mapInArrow(_merge_spans, _SPAN_SCHEMA)


def _gather_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate byte ranges, which must be ascending and non-overlapping."""
    endpoints = np.column_stack([starts, starts + lengths]).ravel()
    mask = np.repeat(np.tile([False, True], len(starts)), np.diff(endpoints, prepend=0))
    return data[: len(mask)][mask]


def _extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pieces in map(unpack, batch["payload"]):
            endpoints = np.column_stack(
                [pieces.offsets, pieces.offsets + pieces.lengths]
            ).ravel()
            doc_offsets = run_offsets(pieces.doc_ids, pieces.variants)
            first_pieces = select_pieces(pieces, doc_offsets[:-1])
            keys = {
                "doc_id": first_pieces.doc_ids,
                "variant": first_pieces.variants.astype(np.int32),
            }
            yield pa.record_batch(
                {
                    **keys,
                    "spans": to_list_array(endpoints.astype(np.int32), 2 * doc_offsets),
                }
            )


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Pack the row index into the upper 32 bits so spans only sort and merge within a document.
        row_prefixes = np.arange(len(batch) + 1) << 32
        endpoint_prefixes = np.repeat(
            row_prefixes[:-1], batch["spans"].value_lengths().to_numpy()
        )
        starts, ends = np.sort(
            (endpoint_prefixes + batch["spans"].flatten().to_numpy()).reshape(-1, 2).T
        )
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = starts[1:] > ends[:-1]
        merged = np.column_stack(
            [starts[is_boundary[:-1]], ends[is_boundary[1:]]]
        ).ravel()
        spans = to_list_array(
            merged.astype(np.int32), np.searchsorted(merged, row_prefixes)
        )
        yield batch.drop_columns("spans").append_column("spans", spans)


def _chunk_texts(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BLOCK_BYTES):
        data, text_offsets = flatten_bytes(batch["text"])
        window_counts = np.maximum(np.diff(text_offsets) - window + 1, 0)
        rows, chunk_indices = ragged_indices(-(-window_counts // _PIECE_WINDOWS))
        offsets = chunk_indices * _PIECE_WINDOWS
        lengths = np.minimum(window_counts[rows] - offsets, _PIECE_WINDOWS) + window - 1
        doc_ids, variants = (
            batch[name].to_numpy()[rows] for name in ("doc_id", "variant")
        )
        pieces = Pieces(
            doc_ids, variants, offsets, lengths, text_offsets[rows] + offsets, data
        )
        for start, end in iter_chunk_ranges(lengths, _BLOCK_BYTES):
            yield from serialize_block(select_pieces(pieces, slice(start, end)))
