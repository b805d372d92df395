"""Tests for extracting offers from hand-labelled messages. Product names are fictional."""

from pyspark.sql import functions as F

from postmart import schemas
from postmart.queries.snapshot import Snapshot
from postmart.reports.prices import extract_offers, compute_price_ranges
from tests.odd_rows import message, numbered
from tests.support import data_dir, make_df, rows_of

LABELLED_MESSAGES = {
    "**Abcol** PRICE:90": [("abcol", None, None, 90)],
    "In stock. Abcol 2.5 mg tablets, price 1,200.50 birr": [
        ("abcol", "2.5mg", "tablets", 1200.5)
    ],
    "Zed 5ml\tprice 7, Crème2 price 8.": [
        ("zed", "5ml", None, 7),
        ("crème2", None, None, 8),
    ],
    "Abcol price 15% off, Zed price 30": [("zed", None, None, 30)],
    "Abcol price 12,3456": [("abcol", None, None, 12)],
    "9lives price 5, Abcol\nprice 6, Abcol prices 7, price 8": [],
    None: [],
}


def extract_labelled_offers(spark):
    rows = numbered("row_id", [message(1, text=text) for text in LABELLED_MESSAGES])
    return extract_offers(make_df(spark, schemas.RAW_MESSAGES, rows))


def test_extracts_offers_at_any_position_in_both_price_formats(spark):
    expected = [
        (row_id, position, *offer)
        for row_id, labels in enumerate(LABELLED_MESSAGES.values(), start=1)
        for position, offer in enumerate(labels, start=1)
    ]
    columns = ("row_id", "offer_position", "product", "strength", "form", "price")
    assert rows_of(extract_labelled_offers(spark), *columns) == expected


def test_price_range_aggregates_across_strengths_and_forms(spark):
    assert rows_of(compute_price_ranges(extract_labelled_offers(spark))) == [
        ("abcol", 3, 1, 2, 12, 90, 1200.5, "pharma"),
        ("crème2", 1, 1, 1, 8, 8, 8, "pharma"),
        ("zed", 2, 1, 2, 7, 18.5, 30, "pharma"),
    ]


def test_extracts_offers_for_at_least_98_percent_of_price_mentions(spark):
    messages = Snapshot(spark, data_dir("sf0.1")).messages()
    mention_count = F.sum(F.regexp_count("message_text", F.lit(r"(?i)price\W*[0-9]")))
    assert (
        extract_offers(messages).count()
        >= 0.98 * messages.agg(mention_count).first()[0]
    )
