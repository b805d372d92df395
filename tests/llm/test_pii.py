"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re

import pytest

from postmart.llm.pii import find_personal_data
from postmart.llm.pii.examples import generate_synthetic_examples
from postmart.llm.pii.model import train_pii_model
from tests.llm.brute_force import reference_pii_spans
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, sort_rows
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(generate_synthetic_examples(spark))


def test_base_spans_match_regex_reference(spark, model):
    rng = random.Random(8)
    parts = [
        "a@b.co",
        "_x@y",
        ".",
        " ",
        "-",
        "+",
        "(",
        "😀é",
        "\n",
        "10.0.0.1",
        "256",
        "007",
        "1",
    ]
    parts += ["4111 1111 1111 1111", "+1 (316) 555-2121", "+378282246310005", "0" * 12]
    rows = [
        (n, "".join(rng.choices(parts, k=rng.randrange(12)))) for n in range(600)
    ] + EDGE_CASE_ROWS
    result_df = find_personal_data(make_documents_df(spark, rows), model)
    assert not re.search("Python|Arrow|hashpartitioning", get_executed_plan(result_df))
    base_spans = [
        (row.doc_id, [span[:3] for span in row.spans if span.is_base])
        for row in result_df.collect()
    ]
    assert sort_rows(base_spans) == sort_rows(
        (doc_id, reference_pii_spans(text)) for doc_id, text in rows
    )


def test_redacts_pii_based_on_context_and_format(spark, model):
    cases = {
        "😀 mail jo@example.org or call 415-555-0199.": "😀 mail [EMAIL] or call [PHONE].",
        "write to jo [at] example [dot] org today": "write to [EMAIL] today",
        "my SSN is 078-05-1120, born on 1984-03-17": (
            "my SSN is [NATIONAL_ID], born on [BIRTH_DATE]"
        ),
        "login with password=hunter2x99 please": "login with password=[SECRET] please",
        "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
        "card 4111.1111.1111.1111 expired": "card [CARD] expired",
        "dial +378282246310005": "dial [PHONE]",
        "order 415-555-0199 was posted 2021-03-17 at 12:30:45": None,
        "commit 9fceb02d0ae598e95dc970b74767f19372d61af8, version 2.10.1234": None,
        "about 1 250 000 people, pi is 3.1415926, status: pending": None,
    }
    result_df = find_personal_data(
        make_documents_df(spark, enumerate(cases)), model
    ).orderBy("doc_id")
    assert [row.redacted for row in result_df.collect()] == [
        redacted or text for text, redacted in cases.items()
    ]


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(spark, count=750, seed=99).collect()
    result_df = find_personal_data(
        make_documents_df(spark, enumerate(row.text for row in examples)), model
    )
    predicted = {
        (row.doc_id, span.kind) for row in result_df.collect() for span in row.spans
    }
    base_matches = {
        (n, span[0])
        for n, row in enumerate(examples)
        for span in reference_pii_spans(row.text)
    }
    expected = {(n, span.kind) for n, row in enumerate(examples) for span in row.spans}
    assert len(predicted & expected) >= 0.95 * len(expected)
    assert len(predicted - base_matches - expected) <= 0.03 * len(predicted)


def test_handles_long_repetitive_text_and_empty_input(spark, model):
    texts = [
        "a" * 300_000 + " @ x",
        "1 " * 100_000,
        "x@" + "y." * 100_000 + "z",
        "é 1.2.3.4" * 5000,
    ]
    result_df = find_personal_data(
        make_documents_df(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    assert [sum(span.is_base for span in row.spans) for row in result_df.collect()] == [
        0,
        0,
        1,
        5000,
    ]
    untrained_model = train_pii_model(generate_synthetic_examples(spark).limit(0))
    assert (
        find_personal_data(make_documents_df(spark, []), untrained_model).collect()
        == []
    )
