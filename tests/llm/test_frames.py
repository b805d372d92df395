"""Tests for joining findings back to documents, below and above the broadcast threshold."""

import pytest
from pyspark.sql import functions as F

from postmart.llm.frames import (
    FINDINGS_BYTES,
    checkpoint,
    select_keyed_texts,
    exclude_documents,
)
from postmart.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from postmart.llm.simhash import drop_near_duplicates
from tests.llm.brute_force import reference_line_dedup
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import get_executed_plan

ROWS = [
    (n, generate_text(n, 30) + "\nMenu" * (n % 2)) for n in range(40)
] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def frugal_spark(spark):
    """Return a session with broadcasting of findings disabled."""
    session = spark.newSession()
    session.conf.set(FINDINGS_BYTES.setting, "-1")
    return session


def test_exclude_documents_avoids_shuffle_below_broadcast_threshold(choppy_spark):
    docs = checkpoint(make_documents_df(choppy_spark, ROWS)).rows
    filtered_df = exclude_documents(docs, select_keyed_texts(docs.filter("doc_id = 3")))
    assert "hashpartitioning" not in get_executed_plan(filtered_df)
    assert filtered_df.count() == len(ROWS) - 1


def test_excludes_documents_above_broadcast_threshold(frugal_spark):
    docs = make_documents_df(frugal_spark, ROWS).withColumns(
        {"_cell": F.lit(1), "_bits": F.lit(2)}
    )
    rejected_df = docs.filter("doc_id IS NULL OR doc_id < 10 OR text = 'One id'")
    filtered_df = exclude_documents(docs, select_keyed_texts(rejected_df))
    assert filtered_df.columns == docs.columns
    assert sort_rows(filtered_df.collect()) == sort_rows(
        docs.exceptAll(rejected_df).collect()
    )
    assert exclude_documents(docs, select_keyed_texts(docs.limit(0))).count() == len(
        ROWS
    )


def test_deduplicates_lines_above_broadcast_threshold(frugal_spark):
    docs = make_documents_df(frugal_spark, ROWS)
    deduped_df = apply_bitmaps(docs, build_keep_bitmaps(docs), count_as="lost")
    actual = deduped_df.select("doc_id", "text", "lost").collect()
    assert sort_rows(actual) == sort_rows(
        reference_line_dedup(ROWS, 10, keep_first=False)
    )


def test_drops_near_duplicates_above_broadcast_threshold(frugal_spark):
    first = (1, generate_text(1, 50))
    second = (3, generate_text(3, 50))
    docs = make_documents_df(
        frugal_spark, [first, first, (2, first[1]), second, (None, first[1])]
    )
    deduped_df = drop_near_duplicates(docs).select("doc_id", "text")
    assert sort_rows(deduped_df.collect()) == sort_rows(
        [first, second, (None, first[1])]
    )
