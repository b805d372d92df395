"""Tests for column expressions against handwritten cases and Python reference implementations."""

import csv
import hashlib
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from postmart import schemas
from postmart.functions import numbers, paths, text, times
from postmart.functions.keys import surrogate_key
from postmart.functions.wildcards import matches_pattern, build_search_pattern
from postmart.sources.detection_csv import parse_csv_lines
from tests.support import parse_utc, make_df


@pytest.fixture
def apply(wary_spark):
    """Evaluate a column expression over argument tuples of the given types, preserving order."""

    def evaluate(column_fn, input_types, input_rows):
        columns = [f"c{index}" for index in range(len(input_types))]
        schema = ", ".join(map(" ".join, zip(columns, input_types)))
        df = make_df(
            wary_spark, schema, [dict(zip(columns, values)) for values in input_rows]
        )
        return (
            df.select(column_fn(*map(F.col, columns))).toArrow().column(0).to_pylist()
        )

    return evaluate


@pytest.fixture
def check(apply):
    def assert_cases(column_fn, cases, input_type="string"):
        assert dict(zip(cases, apply(column_fn, [input_type], zip(cases)))) == cases

    return assert_cases


def test_normalises_handles_to_channel_names(check):
    check(
        text.channel_of_handle,
        {
            "@MedShop24": "medshop24",
            " \t@@a\n": "a",
            " b\x1f": "b",
            "@ c": " c",
            "d@": "d@",
        },
    )


def test_display_name_capitalises_after_punctuation(check):
    check(
        text.display_name,
        {"foo-bar_9qux": "Foo-Bar 9qux", "éa.b": "Éa.B", "__": "  ", "": ""},
    )


def test_terms_are_tokenised_before_lowercasing(check):
    check(
        text.terms,
        {
            "Cream,CREAM\tgel THIS 500mg": ["cream", "cream", "500mg"],
            "\u212ailo": [],
            None: [],
        },
    )


def test_extracts_parent_folder_and_file_stem(check):
    check(
        paths.parent_folder,
        {"a/b/c.jpg": "b", "b/c": "b", "/c": "", "c": "", "a//c": ""},
    )
    check(paths.file_stem, {"a.b/c.d.jpg": "c.d", "a.b/c": "", ".jpg": "", "c.": "c"})


def test_surrogate_key_distinguishes_null_from_empty_string(apply):
    key_parts = [(1, "é"), (1, ""), (1, None)]
    keys = apply(lambda *_: surrogate_key("c0", "c1"), ["int", "string"], key_parts)
    assert keys[0] == hashlib.md5("1-é".encode()).hexdigest()
    assert len(set(keys)) == 3


def test_iso_timestamps_are_parsed_strictly(check):
    noon = parse_utc("2025-06-01 12:00")
    valid = ["2025-06-01T12:00:00", "2025-06-01 12:00:00Z", "2025-06-01T15:00:00+03:00"]
    valid += ["2025-06-01T12:00", "20250601T120000Z"]
    valid += ["2025-06-01T04:00-08", "2025-06-01T15:00+0300"]
    invalid = [
        "2025-06-01",
        "2025",
        "now",
        "",
        "2025-06-01T25:00:00",
        "2025-06-01T12:00:00Z\n",
    ]
    invalid += ["2025-6-1T12:00:00", "2025-06-01T12:00:00 UTC", None]
    fractional_cases = {
        f"2025-06-01T12:00:00{sep}05": parse_utc("2025-06-01 12:00:00.05")
        for sep in ".,"
    }
    check(
        times.parse_iso,
        dict.fromkeys(valid, noon) | dict.fromkeys(invalid) | fractional_cases,
    )


def test_format_iso_and_utc_day_match_python(check):
    timestamps = [
        "2025-03-09 02:30",
        "2025-06-01 08:23:11.0001",
        "1969-12-31 23:59:59.999999",
    ]
    check(
        times.format_iso,
        {parse_utc(ts): parse_utc(ts).isoformat() for ts in timestamps},
        "timestamp",
    )
    check(
        times.utc_day,
        {parse_utc(ts): parse_utc(ts).date() for ts in timestamps},
        "timestamp",
    )


def test_rounded_ratio_rounds_exact_ties_away_from_zero(apply):
    rng = random.Random(1)
    pairs = [(2675, 1000), (-1, 8), (1, 8), (2**63 - 1, 3), (5 * 10**11 - 1, 10**14)]
    pairs += [(rng.randint(-9999, 9999), rng.randint(1, 400)) for _ in range(2000)]
    expected = [
        (Decimal(n) / d).quantize(Decimal("0.01"), ROUND_HALF_UP) for n, d in pairs
    ]
    actual = apply(
        lambda n, d: numbers.rounded_ratio(n, d, 2), ["bigint"] * 2, [*pairs, (1, 0)]
    )
    assert actual == [*expected, None]


def test_round_binary_matches_python_on_ties(apply):
    values = [step / 100_000 for step in range(5, 100_010, 10)] + [0.0, 1e22, 1e300]
    actual = apply(
        lambda value: numbers.round_binary(value, 4), ["double"], zip(values)
    )
    assert actual == [round(value, 4) for value in values]


def test_utf16_span_matches_python_for_every_offset_and_length(apply):
    utf16_bytes = "a💊é💊💊z".encode("utf-16-be")

    def reference_span(offset, length):
        if offset < 0 or length < 1 or 2 * (offset + length) > len(utf16_bytes):
            return None
        try:
            return utf16_bytes[2 * offset : 2 * (offset + length)].decode("utf-16-be")
        except UnicodeDecodeError:
            return None

    spans = [(offset, length) for offset in range(-1, 11) for length in range(-1, 11)]
    actual = apply(
        text.utf16_span,
        ["binary", "int", "int"],
        [(utf16_bytes, *span) for span in spans],
    )
    assert actual == [reference_span(*span) for span in spans]


def matches(message, query):
    pattern = build_search_pattern(query)
    return matches_pattern(message, pattern["needle"], pattern["regex"])


def test_wildcards_match_reference_regex(apply):
    def reference_match(message, query):
        tokens = re.findall(r"\\.|.", f"%{query.lower()}%", re.DOTALL)
        regex_parts = [
            {"%": ".*", "_": "."}.get(token, re.escape(token[-1])) for token in tokens
        ]
        return bool(re.fullmatch("".join(regex_parts), message, re.DOTALL))

    rng = random.Random(2)

    def random_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    cases = [
        (random_string("aab%_\\\n💊.", 12), random_string("aAb%%__\\\n💊.", 5))
        for _ in range(4000)
    ]
    expected = [reference_match(*case) for case in cases]
    assert 500 < sum(expected) < 3500
    assert apply(matches, ["string"] * 2, cases) == expected


def test_many_wildcards_avoid_catastrophic_backtracking(apply):
    assert apply(matches, ["string"] * 2, [("zz" + "e" * 4000, "e%" * 40 + "zz")]) == [
        False
    ]


def test_parse_csv_lines_matches_python_csv_reader(spark):
    rng = random.Random(3)
    suffixes = ["".join(rng.choices('a,," ', k=rng.randint(0, 9))) for _ in range(2000)]
    lines = [
        {"line_id": n, "line_text": f"p,c,1,cup,0.5,{suffix}"}
        for n, suffix in enumerate(suffixes)
    ]
    for row in parse_csv_lines(
        make_df(spark, schemas.DETECTION_CSV_LINES, lines)
    ).collect():
        records = list(csv.reader([row.line_text + "\n", "next line"]))
        is_complete = len(records) == 2 and len(records[0]) >= 7
        assert row.verdict == ("ok" if is_complete else "short"), row.line_text
        assert (
            not is_complete or [row.image_category, row.model_name] == records[0][5:7]
        )
