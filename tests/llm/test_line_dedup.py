"""Tests for line deduplication against a brute-force reference."""

import random

import pytest

from postmart.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.brute_force import reference_line_dedup
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
)


def make_corpus():
    rng = random.Random(3)
    line_pool = [generate_text(seed, 3) for seed in range(60)] + [
        "",
        " ",
        "É",
        "é",
        "x",
    ]
    rows = [
        (7777, "\n".join(["Menu", "only here", generate_text(5, 4)] * 5000)),
        (None, "menu"),
    ]
    for doc_id in range(120):
        lines = rng.choices(line_pool, k=5) + [
            generate_text(1000 + doc_id, 6),
            " MENU\t\r",
        ]
        rows.append((doc_id, "\n".join(rng.sample(lines, rng.randint(1, 7)))))
    return rows + rows[5:8] + EDGE_CASE_ROWS


@pytest.mark.parametrize("min_documents, keep_first", [(10, False), (2, True)])
def test_deduplicates_lines_across_batches_and_partitions(
    choppy_spark, min_documents, keep_first
):
    docs = make_documents_df(choppy_spark, make_corpus())
    deduped_df = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents, keep_first), count_as="lost"
    )
    assert deduped_df.columns == [*docs.columns, "lost"]
    actual = deduped_df.select("doc_id", "text", "lost").collect()
    assert sort_rows(actual) == sort_rows(
        reference_line_dedup(make_corpus(), min_documents, keep_first)
    )


def test_bitmaps_are_run_length_encoded_and_omit_unchanged_documents(spark):
    docs = make_documents_df(
        spark, [(1, "a\nb\nown\n\nA"), (2, "mine\nb\na"), (3, "other")]
    )
    bitmaps = build_keep_bitmaps(docs, min_documents=2).select(
        "doc_id", "n_dropped", "keep_runs"
    )
    assert sort_rows(bitmaps.collect()) == [(1, 3, [0, 2, 2, 1, 0]), (2, 2, [1, 2, 0])]


def test_handles_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert apply_bitmaps(docs, build_keep_bitmaps(docs)).collect() == []
