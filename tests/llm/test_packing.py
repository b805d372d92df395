"""Tests for sequence packing: exact token ID round trips and token, segment and loss limits."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from postmart.llm.packing import (
    SequenceLimits,
    TokenizerConfig,
    pack_examples,
    pack_bins,
)
from postmart.llm.queries import word_tokenizer_config
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import make_df, get_executed_plan


def validate_and_group_sequences(segments, limits):
    """Group segments by sequence ID and assert each sequence is contiguous and within limits."""
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        assert len(sequence) <= limits.segments
        assert sum(segment.length for segment in sequence) <= limits.tokens
        assert sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens
    return sequences


def decode_token_ids(segment):
    return np.frombuffer(segment.ids, "<u4").tolist()


def test_packs_each_token_exactly_once_with_low_padding(choppy_spark):
    tokenizer_config = word_tokenizer_config()
    rng = random.Random(6)
    rows = [(n, generate_text(n, rng.choice([3, 20, 60]))) for n in range(9000)]
    rows += [(-9, generate_text(0, 30_000)), (-8, "\xa0 　x\xa0y ́z"), *EDGE_CASE_ROWS]
    packed_df = pack_examples(
        make_documents_df(choppy_spark, rows).coalesce(2), tokenizer_config
    )
    assert "Exchange" not in get_executed_plan(packed_df)
    segments = packed_df.collect()

    tokenizer = Tokenizer.from_file(tokenizer_config.path)
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected += [
            (doc_id, start, len(ids), ids[start : start + 2048])
            for start in range(0, len(ids), 2048)
        ]
    actual = [
        (segment.doc_id, segment.start, segment.doc_tokens, decode_token_ids(segment))
        for segment in segments
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert sum(segment.length for segment in segments) > 0.97 * 2048 * len(
        validate_and_group_sequences(segments, SequenceLimits())
    )


def test_excludes_prompts_from_loss_and_respects_all_limits(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=40)
    rng = random.Random(7)
    rows = [
        {
            "doc_id": n,
            "ask": generate_text(n, rng.randrange(50)) or None,
            "text": generate_text(-n, n % 20),
        }
        for n in range(200)
    ]
    examples = make_df(spark, "doc_id long, ask string, text string", rows)
    segments = pack_examples(
        examples, TokenizerConfig(path, 50256), limits, prompt="ask"
    ).collect()
    validate_and_group_sequences(segments, limits)
    tokenizer = Tokenizer.from_file(path)
    for row in rows:
        doc_segments = sorted(
            segment for segment in segments if segment.doc_id == row["doc_id"]
        )
        prompt, answer = (
            tokenizer.encode(row[name] or "").ids for name in ("ask", "text")
        )
        assert [
            token for segment in doc_segments for token in decode_token_ids(segment)
        ] == [*prompt, *answer, 50256]
        assert sum(segment.loss_tokens for segment in doc_segments) == len(answer) + 1


def test_packing_is_deterministic_on_task_retry_with_reordered_rows(spark):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

    rows = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(40)]
    baseline_df, reordered_df = (
        pack_examples(
            make_documents_df(spark, input_rows).coalesce(1), word_tokenizer_config()
        )
        for input_rows in (rows, rows[::-1])
    )
    assert (
        reordered_df.mapInArrow(fail_first_attempt, reordered_df.schema).collect()
        == baseline_df.collect()
    )


def test_items_with_complementary_demands_share_a_bin():
    demands = np.array([[5, 5, 5, 5, 1, 1, 1, 1], [1, 1, 1, 1, 5, 5, 5, 5]])
    order, bounds = pack_bins(demands, np.array([12, 12]))
    assert sorted(order) == list(range(8)) and bounds.tolist() == [0, 4, 8]


def test_handles_empty_input_and_rejects_invalid_limit(spark):
    assert (
        pack_examples(make_documents_df(spark, []), word_tokenizer_config()).collect()
        == []
    )
    with pytest.raises(ValueError):
        SequenceLimits(loss_tokens=0)
