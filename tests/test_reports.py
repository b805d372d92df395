"""Tests for report parameters and row ordering."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from postmart import schemas
from postmart.errors import UnknownChannel
from postmart.functions.wildcards import matches_pattern, build_search_pattern
from postmart.plans.marts import Models
from postmart.queries.snapshot import AS_OF
from postmart.reports import activity, search, visual
from tests.odd_rows import numbered
from tests.support import parse_utc, make_df, rows_of


@pytest.fixture(scope="module")
def models(odd):
    return dict(odd.models())


@pytest.fixture
def star(models):
    return models["fct_messages"], models["dim_channels"]


def test_channel_activity_is_sorted_by_date_descending(star):
    report = activity.channel_activity(*star, AS_OF, days=31, channel="Pharma")
    days = [
        row.activity_date
        for row in report.collect()
        if row.channel_type == "Pharmaceutical"
    ]
    assert days == [
        date(2025, 7, 1),
        date(2025, 6, 10),
        date(2025, 6, 1),
        date(2025, 5, 31),
    ]
    with pytest.raises(UnknownChannel):
        activity.channel_activity(*star, AS_OF, channel="nobody")


def test_search_supports_wildcards_limit_and_channel_filter(star):
    (top_result,) = search.search_messages(
        *star, "L_NG%AGO", limit=1, channel="Quiet"
    ).collect()
    assert (top_result.message_text, top_result.total_results) == ("long ago again", 2)
    assert search.search_messages(*star, "long", channel="vet").isEmpty()


def test_search_matches_full_text_and_returns_truncated_text(star):
    top_result = search.search_messages(*star, "💊 cream", limit=1).first()
    assert top_result.message_text == "x" * 499 + "💊"


def test_batch_search_matches_cross_join_baseline(spark, odd):
    queries = ["cream", "CREAM", "l_ng%ago", "g a", "  ", "%%", "__", "💊 c"]
    queries += ["e%e", "\\%", "a_", "zzz"]
    rows = numbered(
        "request_id", [{"report": "search", "query_text": text} for text in queries]
    )
    requests = make_df(spark, schemas.REPORT_REQUESTS, rows)
    messages = odd.messages()
    pairs = messages.filter("has_text").crossJoin(
        requests.withColumn("p", build_search_pattern("query_text"))
    )
    expected = pairs.filter(
        matches_pattern(F.lower("message_text"), F.col("p.needle"), F.col("p.regex"))
    )
    actual = search.SearchMatcher(requests).matches(messages)
    assert (
        rows_of(actual, "request_id", "row_id")
        == rows_of(expected, "request_id", "row_id")
        != []
    )


def test_image_reports_are_sorted_by_count_descending(models, star):
    detections = models["fct_image_detections"]
    message_counts = [
        row.total_messages for row in visual.visual_content(*star, detections).collect()
    ]
    image_counts = [
        row.image_count for row in visual.summarise_detections(detections).collect()
    ]
    for counts in (message_counts, image_counts):
        assert counts == sorted(counts, reverse=True) != sorted(counts)
