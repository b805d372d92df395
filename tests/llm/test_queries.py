"""Integration tests for the corpus queries and pipeline on the sample tables."""

import hashlib
import html
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from postmart.llm import queries
from postmart.llm.frames import checkpoint
from postmart.llm.sql import RECURRING_LINES
from tests.llm.brute_force import (
    reference_simhash_groups,
    reference_line_dedup,
    reference_passage_dedup,
    reference_pii_spans,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, sort_rows
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def pairs(sample_dir):
    def read_rows(name, *columns):
        table = pq.read_table(f"{sample_dir}/{name}.parquet", columns=list(columns))
        return list(zip(*table.to_pydict().values()))

    return read_rows


@pytest.fixture(scope="module")
def docs(pairs):
    return pairs("documents", "doc_id", "text")


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_recurring_lines_match_sql_reference(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(RECURRING_LINES).to_arrow_table()
    assert_same_rows(queries.recurring_lines(spark, sample_dir).toArrow(), expected)


def test_repeated_passages_match_reference(spark, sample_dir, docs):
    expected = [
        (doc_id, size, size - len(deduped_bytes), len(spans), sha256(deduped_bytes))
        for doc_id, size, spans, deduped_bytes in reference_passage_dedup(docs, 50)
    ]
    assert sort_rows(
        queries.repeated_passages(spark, sample_dir).collect()
    ) == sort_rows(expected)


def test_personal_data_adds_extra_spans_only_to_documents_with_secrets(
    spark, sample_dir, docs
):
    results_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc_id, text in docs:
        base_spans = ",".join(
            ":".join(map(str, span)) for span in reference_pii_spans(text)
        )
        assert results_by_id[doc_id].base_sha256 == sha256(base_spans.encode())
        assert (results_by_id[doc_id].spans != base_spans) == bool(
            re.search("AKIA|password=|token = ", text)
        )


def test_page_texts_match_article_content(spark, sample_dir, pairs):
    def extract_article_text(page):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in pairs("pages", "page_id", "html")
    }
    actual = queries.page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected


def test_pipeline_matches_brute_force_reference(spark, sample_dir, docs, pairs):
    high_quality_ids = {
        row.doc_id
        for row in queries.document_quality(spark, sample_dir).collect()
        if row.kept
    }
    rows = [row for row in docs if row[0] in high_quality_ids]
    rows = [row[:2] for row in reference_line_dedup(rows, 10, keep_first=False)]
    canonical_ids = {
        component_id for _, _, component_id in reference_simhash_groups(rows, 3)
    }
    benchmark_items = [text for _, text in pairs("benchmark", "item_id", "text")]
    rows = [
        row
        for row in rows
        if row[0] in canonical_ids
        and not any(item in row[1] for item in benchmark_items)
    ]
    assert len(rows) < len(canonical_ids) < len(high_quality_ids) < len(docs)

    tokenizer = Tokenizer.from_file(queries.word_tokenizer_config().path)
    tokens_by_doc = {}
    for segment in sorted(corpus_pipeline.run(spark, sample_dir).collect()):
        assert segment.ids_crc32 == zlib.crc32(segment.ids)
        tokens_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in rows
    }


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_all_stages_handle_edge_case_rows_clashing_columns_and_empty_input(
    spark, sample_dir, rows
):
    input_df = checkpoint(make_documents_df(spark, rows)).rows
    *filtered_dfs, packed_df = (
        stage(spark, input_df, sample_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.columns == input_df.columns for df in filtered_dfs)
    high_quality, line_deduped, near_deduped, decontaminated = (
        sort_rows(df.collect()) for df in filtered_dfs
    )
    assert all(len(text.split()) >= 10 for _, text, *_ in high_quality)
    assert line_deduped == decontaminated == sort_rows(input_df.collect())
    assert (len(near_deduped), packed_df.count()) == ((6, 9) if rows else (0, 0))
