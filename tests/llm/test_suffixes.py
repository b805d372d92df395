"""Tests for passage deduplication against a brute-force reference that indexes every window."""

import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from postmart.llm.frames import FINDINGS_BYTES, checkpoint, select_keyed_texts
from postmart.llm.suffixes import remove_repeated_passages, sorting
from postmart.llm.suffixes.blocks import build_text_blocks
from postmart.llm.suffixes.seeds import SeedConfig, find_shared_runs
from postmart.llm.suffixes.sorting import BUCKET_BYTES, SAMPLE_BYTES, multikey_quicksort
from tests.llm.brute_force import reference_passage_dedup
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import get_executed_plan


def assert_matches_reference(spark, rows, size=50):
    result_rows = remove_repeated_passages(
        make_documents_df(spark, rows), size
    ).collect()
    actual = [
        (doc_id, n, list(map(tuple, spans)), bytes(deduped))
        for doc_id, n, spans, deduped in result_rows
    ]
    assert sort_rows(actual) == sort_rows(reference_passage_dedup(rows, size))


def test_handles_duplicates_edits_common_passages_and_edge_case_rows(choppy_spark):
    rng = random.Random(1)
    source = generate_text(0, 400)
    long_text = generate_text(1, 40_000)
    rows = [
        (500, source),
        (3, source),
        (700, long_text),
        (701, long_text[60_000:140_000]),
        *EDGE_CASE_ROWS,
    ]
    rows += [
        (800, "ab" * 300),
        (801, "ba" * 40),
        (802, "\0" * 49),
        (803, "\0" * 51),
        (804, "\0" * 50),
    ]
    for doc_id in range(10, 200):
        start = rng.randrange(len(source))
        excerpt = source[
            start : start + rng.choice([40, 45, 47, 48, 49, 50, 51, 75, 200])
        ]
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 9)}#{excerpt}#{generate_text(-doc_id, 5)} {source[:70]}",
            )
        )
    assert_matches_reference(choppy_spark, rows)


def test_short_windows_over_binary_alphabet_in_sharded_buckets(spark):
    session = spark.newSession()
    rng = random.Random(2)
    session.conf.set(BUCKET_BYTES.setting, "8000")
    session.conf.set(SAMPLE_BYTES.setting, "5000")
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(150)]
    assert_matches_reference(session, list(enumerate(texts, start=-70)), size=17)


def test_keeps_repeats_within_a_single_document(spark):
    assert_matches_reference(
        spark, [(1, generate_text(1, 30) * 3), (2, generate_text(2, 30))]
    )


def test_removes_duplicate_passage_from_later_document(spark):
    passage = generate_text(1, 30)
    docs = make_documents_df(spark, [(1, passage), (2, f"<{passage}>")])
    actual = remove_repeated_passages(docs).select("doc_id", "kept").collect()
    assert dict(actual) == {1: passage.encode(), 2: b"<>"}


def test_removes_spans_above_broadcast_threshold(spark):
    session = spark.newSession()
    passage = generate_text(0, 30)
    session.conf.set(FINDINGS_BYTES.setting, "-1")
    rows = [
        (doc_id, generate_text(doc_id, 20) + passage * (doc_id % 2))
        for doc_id in range(1, 30)
    ]
    assert_matches_reference(session, rows + EDGE_CASE_ROWS)


def test_removes_long_duplicate_as_one_span_without_shuffling_text(spark):
    session = spark.newSession()
    text = generate_text(0, 5000)
    session.conf.set(FINDINGS_BYTES.setting, "100")
    docs = checkpoint(make_documents_df(session, [(1, text), (2, text)])).rows
    result_df = remove_repeated_passages(docs).select("doc_id", "removed")
    assert "hashpartitioning" not in get_executed_plan(result_df)
    assert dict(result_df.collect()) == {1: [], 2: [(0, len(text.encode()))]}


def test_overlapping_runs_have_low_storage_overhead(spark):
    originals = select_keyed_texts(
        make_documents_df(spark, [(n, generate_text(n, 2000)) for n in range(20)])
    )
    duplicates = originals.withColumn("doc_id", F.col("doc_id") + 100)
    text_blocks = build_text_blocks(originals.union(duplicates), 50)
    runs = find_shared_runs(text_blocks, SeedConfig(50, 24))
    payload_bytes = [
        result.rows.agg(F.sum(F.length("payload"))).first()[0]
        for result in (text_blocks, runs)
    ]
    assert runs.measures["n_bytes"] > 4 * text_blocks.measures["n_bytes"]
    assert payload_bytes[1] < 1.5 * payload_bytes[0]


def test_finds_all_duplicates_when_common_passage_spans_sort_passes(spark, monkeypatch):
    session = spark.newSession()
    passage = string.ascii_letters[:50]
    checkpoints = []
    session.conf.set(sorting.PASS_BYTES.setting, "1")
    session.conf.set(BUCKET_BYTES.setting, "2000")

    def checkpoint_and_count_repeats(df):
        checkpoints.append(checkpoint(df, repeats=F.sum(F.length("numbers") / 4)))
        return checkpoints[-1]

    monkeypatch.setattr(sorting, "checkpoint", checkpoint_and_count_repeats)
    assert_matches_reference(
        session, [(doc_id, passage) for doc_id in range(-200, 200)]
    )
    repeats_per_pass = [result.measures["repeats"] or 0 for result in checkpoints]
    assert sum(repeats_per_pass) == 399
    assert max(repeats_per_pass) < 300


def test_multi_pass_dedup_matches_reference_for_varied_passage_lengths(spark):
    session = spark.newSession()
    rng = random.Random(3)
    session.conf.set(sorting.PASS_BYTES.setting, "1")
    session.conf.set(BUCKET_BYTES.setting, "8000")
    texts = [generate_text(0, 100)]
    for seed in range(1, 120):
        excerpt = rng.choice(texts)[rng.randrange(200) :][: rng.randrange(40, 400)]
        texts.append(generate_text(seed, 30) + excerpt + generate_text(-seed, 10))
    rng.shuffle(texts)
    assert_matches_reference(session, [*enumerate(texts), *EDGE_CASE_ROWS])


def test_handles_empty_input(spark):
    assert_matches_reference(spark, [])


@pytest.mark.parametrize("count", [1, 2, 1000])
def test_multikey_quicksort_orders_and_groups_rows(count):
    keys = np.random.default_rng(count).integers(0, 3, (count, 5)).astype(
        np.uint64
    ) << np.uint64(62)
    order, groups = multikey_quicksort(keys)
    assert keys[order].tolist() == sorted(keys.tolist())
    assert keys[order[groups[:-1]]].tolist() == np.unique(keys, axis=0).tolist()
