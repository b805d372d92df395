"""Cross-document line deduplication, which removes boilerplate such as menus and disclaimers.

Only line hashes are shuffled. They are range-partitioned with a secondary sort by document, which
avoids skew by spreading a very common line over many tasks. A scan of the sorted rows flags each
line's first occurrence and counts its documents. The results are aggregated into one run-length
encoded bitmap per document.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.llm.arrays import ragged_indices, run_offsets, split_batches
from postmart.llm.frames import (
    join_findings,
    checkpoint,
    select_texts_with_id,
    checkpoint_findings,
)
from postmart.llm.words import as_list

_OCCURRENCE_SCHEMA = (
    "high long, low long, doc_id long, variant int, n_lines int, positions array<int>"
)
_FLAGGED_OCCURRENCE_SCHEMA = f"{_OCCURRENCE_SCHEMA}, is_first boolean, is_open boolean"
_LINE_KEY = ["high", "low"]


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    keep_first: bool = False,
    min_chars: int = 1,
) -> DataFrame:
    """Return bitmaps of the lines to keep: doc_id, variant, n_lines, n_dropped and keep_runs.

    Texts are split on line feeds. Each line is normalised to a key by trimming ASCII whitespace
    and lowercasing A-Z; keys are compared by a 128-bit hash. If a key has at least ``min_chars``
    code points and appears in at least ``min_documents`` documents, all its occurrences are
    dropped. ``keep_first`` retains the first occurrence in the document with the lowest id.

    ``keep_runs`` holds the lengths of alternating runs of kept and dropped lines, starting with a
    kept run. Documents with no dropped lines are omitted. Null or empty texts and rows with a null
    doc_id are neither returned nor counted. Rows that share a doc_id count as one document.
    """
    hashed_df = select_texts_with_id(docs).mapInArrow(
        partial(_hash_lines, min_chars), _OCCURRENCE_SCHEMA
    )
    occurrences = checkpoint(hashed_df)
    sorted_df = occurrences.rows.repartitionByRange(*_LINE_KEY, "doc_id")
    sorted_df = sorted_df.sortWithinPartitions(
        *_LINE_KEY, "doc_id", "variant", F.col("positions")[0]
    )
    flagged_df = checkpoint(
        sorted_df.mapInArrow(
            partial(_flag_recurring_lines, min_documents), _FLAGGED_OCCURRENCE_SCHEMA
        )
    ).rows
    occurrences.release()

    resolved_df = _resolve_boundary_keys(flagged_df.filter("is_open"), min_documents)
    recurring_df = flagged_df.filter("NOT is_open").unionByName(resolved_df)
    n_kept = (F.col("is_first") & F.lit(keep_first)).cast("int")
    positions_to_drop = F.slice("positions", n_kept + 1, F.size("positions"))
    dropped_positions = F.array_sort(F.flatten(F.collect_set(positions_to_drop))).alias(
        "dropped"
    )
    per_document_df = recurring_df.groupBy("doc_id", "variant", "n_lines").agg(
        dropped_positions
    )
    return per_document_df.filter(F.size("dropped") > 0).select(
        "doc_id",
        "variant",
        "n_lines",
        F.size("dropped").alias("n_dropped"),
        _run_length_encode(F.col("dropped"), F.col("n_lines")).alias("keep_runs"),
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Replace each text in ``docs`` with its kept lines, joined by line feeds.

    All rows are preserved: if every line is dropped, the text becomes empty. A null text stays
    null. If ``count_as`` is set, a column of that name holds the number of dropped lines.
    """
    joined_df, findings_col = join_findings(docs, checkpoint_findings(bitmaps))
    keep_runs = F.col(findings_col)["keep_runs"]
    text_to_filter = F.when(keep_runs.isNotNull(), F.col("text").cast("binary"))
    filtered_text = F.arrow_udf(_filter_lines, "binary")(
        text_to_filter, keep_runs
    ).cast("string")
    count_cols = (
        {count_as: F.coalesce(F.col(findings_col)["n_dropped"], F.lit(0))}
        if count_as
        else {}
    )
    return joined_df.withColumns(
        {"text": F.coalesce(filtered_text, "text"), **count_cols}
    ).drop(findings_col)


def _hash_lines(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document and line hash, with the line's positions in ascending order."""
    for batch in split_batches(batches):
        digests = []
        row_indices = []
        line_counts = []
        positions = []
        for row_idx, text in enumerate(as_list(batch["text"])):
            lines = text.lower().split(b"\n")
            positions_by_digest = {}
            for position, line in enumerate(lines):
                key = line.strip()
                if (
                    len(key) >= 4 * min_chars
                    or len(key.decode(errors="replace")) >= min_chars
                ):
                    positions_by_digest.setdefault(
                        xxhash.xxh3_128_digest(key), []
                    ).append(position)
            digests += positions_by_digest
            positions += positions_by_digest.values()
            row_indices += [row_idx] * len(positions_by_digest)
            line_counts += [len(lines)] * len(positions_by_digest)
        digest_halves = np.frombuffer(b"".join(digests), "<i8")
        doc_keys = batch.drop_columns("text").take(pa.array(row_indices, pa.int64()))
        yield pa.record_batch(
            {
                "high": digest_halves[0::2],
                "low": digest_halves[1::2],
                "doc_id": doc_keys["doc_id"],
                "variant": doc_keys["variant"],
                "n_lines": pa.array(line_counts, pa.int32()),
                "positions": pa.array(positions, pa.list_(pa.int32())),
            }
        )


def _flag_recurring_lines(
    min_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the occurrences of recurring keys, flagging those in each key's first document.

    The first and last key of a batch may span other batches. Their first ``min_documents``
    documents are emitted with ``is_open`` set, which is enough to resolve them later.
    """
    for batch in batches:
        high, low, doc_ids, variants = (
            batch[name].to_numpy() for name in [*_LINE_KEY, "doc_id", "variant"]
        )
        key_offsets = run_offsets(high, low)
        key_idx, _ = ragged_indices(np.diff(key_offsets))
        doc_rank, _ = ragged_indices(np.diff(run_offsets(high, low, doc_ids)))
        first_row = key_offsets[key_idx]
        last_row = key_offsets[key_idx + 1] - 1
        is_boundary_key = (first_row == 0) | (last_row == len(batch) - 1)
        is_unresolved = is_boundary_key & (
            doc_rank - doc_rank[first_row] < min_documents
        )
        is_first = (doc_ids == doc_ids[first_row]) & (variants == variants[first_row])
        is_recurring = doc_rank[last_row] - doc_rank[first_row] + 1 >= min_documents
        flagged = batch.append_column("is_first", pa.array(is_first))
        yield flagged.append_column("is_open", pa.array(is_unresolved)).filter(
            is_recurring | is_unresolved
        )


def _resolve_boundary_keys(unresolved_df: DataFrame, min_documents: int) -> DataFrame:
    """Return the unresolved occurrences whose key reaches ``min_documents`` across all batches."""
    doc_key = F.struct("doc_id", "variant")
    totals_df = unresolved_df.groupBy(*_LINE_KEY).agg(
        F.count_distinct("doc_id").alias("documents"), F.min(doc_key).alias("earliest")
    )
    recurring_df = unresolved_df.join(
        totals_df.filter(F.col("documents") >= min_documents), _LINE_KEY
    )
    return recurring_df.withColumn("is_first", doc_key == F.col("earliest")).select(
        unresolved_df.columns
    )


def _run_length_encode(dropped_positions: Column, n_lines: Column) -> Column:
    """Encode dropped line positions as the lengths of alternating kept and dropped runs."""
    next_positions = F.transform(dropped_positions, lambda position: position + 1)
    run_boundaries = F.concat(
        F.array_except(dropped_positions, next_positions),
        F.array_except(next_positions, dropped_positions),
    )
    starts = F.array_prepend(F.array_sort(run_boundaries), 0)
    ends = F.array_append(F.array_sort(run_boundaries), n_lines)
    return F.zip_with(starts, ends, lambda start, end: end - start)


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def filter_text(text: bytes, runs: list[int]) -> bytes:
        lines = text.split(b"\n")
        spans = list(pairwise([0, *accumulate(runs)]))
        return b"\n".join(
            line for start, end in spans[::2] for line in lines[start:end]
        )

    rows = zip(as_list(texts), bitmaps.to_pylist())
    return pa.array(
        [text and filter_text(text, runs) for text, runs in rows], pa.binary()
    )
