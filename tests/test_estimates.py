"""Tests that sketches meet their error bounds on inputs large enough to force approximation."""

import math

import pytest
from postmart.reports import estimates
from tests.support import rows_of


@pytest.fixture(scope="module")
def messages(spark):
    """Generate messages that each have one unique term and one from a long-tailed vocabulary."""
    return spark.range(120_000).selectExpr(
        "id as message_id",
        "if(id % 3 = 0, 'hot', concat('c', id % 9000)) as channel_name",
        "concat('only', id, ' word', int(exp(pmod(hash(id), 8000) / 1000))) as message_text",
        "id % 2 = 0 as has_image",
        "int(exp(pmod(hash(id, 1), 15000) / 1000)) as view_count",
    )


def test_view_quantiles_are_within_rank_error(messages):
    subset_df = messages.filter("channel_name in ('hot', 'c1', 'c2')")
    for row in estimates.estimate_view_quantiles(subset_df).collect():
        group_df = subset_df.filter(
            f"channel_name = '{row.channel_name}' and has_image = {row.has_image}"
        )
        views = rows_of(group_df, "view_count")
        assert row.message_count == len(views)
        assert (row.min_views, row.max_views) == (views[0], views[-1])
        for quantile, estimate in (
            (0.5, row.views_p50),
            (0.9, row.views_p90),
            (0.99, row.views_p99),
        ):
            min_rank = max(math.floor((quantile - 0.01) * len(views)), 1)
            assert (
                estimate
                in views[min_rank - 1 : math.ceil((quantile + 0.01) * len(views))]
            )


def test_estimates_distinct_images_over_month_ranges(spark):
    detections_df = spark.range(300_000).selectExpr(
        "concat('image', id % 100003) as image_path",
        "if(id % 3 = 0, 'other', 'lifestyle') as image_category",
        "if(id > 9, make_timestamp(2025, 1 + int(id / 60000), 2, 0, 0, 0), null) as detected_at",
    )
    sketches_df = estimates.image_sketches(detections_df)
    actual = {
        row[:2]: row[2:]
        for row in estimates.estimate_distinct_images(sketches_df).collect()
    }
    assert len(actual) == 3 * 7
    assert actual["(all)", "unknown"] == (10, 10)
    assert actual["(all)", "(all)"] == (300_000, pytest.approx(100_003, rel=0.03))
    assert actual["other", "2025-02"] == (20_000, pytest.approx(20_000, rel=0.03))
    month_range_df = estimates.estimate_distinct_images(
        sketches_df, ("2025-02", "2025-03")
    )
    actual = {row[:2]: row[2:] for row in month_range_df.collect()}
    assert actual["other", "(all)"] == (40_000, pytest.approx(40_000, rel=0.03))
