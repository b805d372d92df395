"""Exact substring deduplication using a distributed suffix array.

Suffixes are range-partitioned by sampled splitters and sorted within buckets (``sorting``). One
record per byte would take about 60 times the corpus size, so the array is built sparsely and then
refined, giving the same result as a full suffix array:

1. Split texts into runs of windows that share a seed, and keep only runs whose seed also occurs in
   another document (``seeds``). Equal windows have equal seeds, so there are no false negatives.
2. Sort the first suffix of each run, truncated to the run's length. This resolves the interior of
   every long repeat with one record per run.
3. Filter the runs that were not fully repeated again with longer seeds, and sort all remaining
   suffixes. This finds short repeats and the exact boundaries of long ones.

Step 2 never marks the earliest occurrence of a window as repeated, so step 3 still sees it. Hashes
are only used to select candidate suffixes; every removal is verified by comparing bytes.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.llm.frames import (
    join_findings,
    text_as_bytes,
    select_texts_with_id,
    checkpoint_findings,
)
from postmart.llm.suffixes.blocks import blocks_to_spans, build_text_blocks
from postmart.llm.suffixes.seeds import SeedConfig, find_shared_runs
from postmart.llm.suffixes.sorting import sort_suffixes
from postmart.llm.words import as_list
from postmart.relational.sizes import repartition_if_small

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_SCHEMA = (
    "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
)


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return each row's doc_id, n_bytes, removed spans and kept (its remaining UTF-8 bytes).

    A byte is removed if it lies in a substring of length ``min_bytes`` that also occurs in a
    document with a smaller doc_id. Substrings are matched against the original input, never cross
    document boundaries, and may overlap. ``removed`` lists the maximal removed spans as
    (start, end); a span may split a multi-byte character.

    Null text is treated as empty. Rows with the same doc_id are not deduplicated against each
    other. Rows with a null doc_id have no ordering, so they are left intact and cause no removals.
    """
    if not 8 <= min_bytes <= 1000:
        raise ValueError("min_bytes must be from 8 to 1000")
    coarse_config = SeedConfig(min_bytes, seed=max(8, min_bytes // 16 * 8))
    fine_config = SeedConfig(min_bytes, seed=min_bytes // 8 * 8)
    text_blocks = build_text_blocks(
        repartition_if_small(select_texts_with_id(docs)), min_bytes
    )
    candidate_runs = find_shared_runs(text_blocks, coarse_config)
    corpus_bytes = text_blocks.measures["n_bytes"]
    text_blocks.release()
    coarse_blocks = sort_suffixes(
        candidate_runs,
        coarse_config.longest_run,
        min_bytes,
        corpus_bytes,
        keep_firsts=True,
    )
    candidate_runs.release()
    unresolved_runs = find_shared_runs(coarse_blocks, fine_config)
    fine_blocks = sort_suffixes(
        unresolved_runs, min_bytes, min_bytes, corpus_bytes, keep_firsts=False
    )
    unresolved_runs.release()

    spans = checkpoint_findings(
        blocks_to_spans(coarse_blocks.rows.union(fine_blocks.rows).filter("repeated"))
    )
    coarse_blocks.release()
    fine_blocks.release()
    joined_df, finding_col = join_findings(docs.select("doc_id", "text"), spans)
    result = F.arrow_udf(_remove_spans, _RESULT_SCHEMA)(
        text_as_bytes(), F.col(finding_col)["spans"]
    )
    return joined_df.select("doc_id", result.alias("cut")).select("doc_id", "cut.*")


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each text's spans, given as a flat list of alternating start and end offsets."""
    sizes, removed_spans, cleaned_texts = [], [], []
    for text, text_spans in zip(as_list(texts), spans):
        sizes.append(len(text))
        if not text_spans.is_valid:
            removed_spans.append([])
            cleaned_texts.append(text)
            continue
        starts, ends = text_spans.values.to_numpy().reshape(-1, 2).T.tolist()
        removed_spans.append(list(zip(starts, ends)))
        cleaned_texts.append(
            b"".join(text[start:end] for start, end in zip([0, *ends], [*starts, None]))
        )
    columns = [
        pa.array(sizes, pa.int64()),
        pa.array(removed_spans, _SPANS_TYPE),
        pa.array(cleaned_texts, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["n_bytes", "removed", "kept"])
