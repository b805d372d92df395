"""The five standard reports, their batch variants, and additional analyses of posts and images."""

from pyspark.sql import DataFrame, SparkSession

from postmart.operators.mentions import compute_mention_pagerank
from postmart.operators.threads import summarise_thread_engagement, resolve_thread_roots
from postmart.queries.marts import fct_product_offers
from postmart.queries.snapshot import AS_OF, Snapshot
from postmart.reports import activity, prices, search, visual
from postmart.reports.entities import count_entities

SEARCHED_WORD = "cream"


def report_channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's all-time totals and its daily activity over the last 30 days."""
    models = Snapshot(spark, data_dir).models()
    return activity.channel_activity(
        models["fct_messages"], models["dim_channels"], AS_OF
    )


def report_search_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most viewed messages containing ``SEARCHED_WORD`` and the total match count."""
    models = Snapshot(spark, data_dir).models()
    return search.search_messages(
        models["fct_messages"], models["dim_channels"], SEARCHED_WORD
    )


def report_visual_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's image rate, detections per category and lift in views from images."""
    return visual.visual_content(
        *Snapshot(spark, data_dir).models().for_visual_content()
    )


def report_detection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image count, share, confidence and views for each image category."""
    return visual.summarise_detections(
        Snapshot(spark, data_dir).models()["fct_image_detections"]
    )


def batch_activity_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answers to all waiting channel-activity requests."""
    snapshot = Snapshot(spark, data_dir)
    requests_df = snapshot["report_requests"]
    return activity.process_activity_requests(requests_df, snapshot.messages(), AS_OF)


def batch_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all pending search requests."""
    snapshot = Snapshot(spark, data_dir)
    matcher = search.SearchMatcher(snapshot["report_requests"])
    return search.process_search_requests(matcher, snapshot.messages())


def product_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price range of each offered product across posts and channels."""
    return prices.compute_price_ranges(fct_product_offers(spark, data_dir))


def entity_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each hashtag, mention and link entity in the fetched messages."""
    return count_entities(Snapshot(spark, data_dir)["fetched_messages"])


def newest_messages_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 500 messages for each channel."""
    return activity.get_latest_messages(Snapshot(spark, data_dir).messages())


def channel_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's daily time series, including days with no posts."""
    return activity.build_daily_series(Snapshot(spark, data_dir).messages())


def calendar_engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up posts and engagement by channel type at month, quarter, year and all-time levels."""
    return activity.build_calendar_rollup(Snapshot(spark, data_dir).staged())


def posting_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise posts and views by channel type and time of week."""
    return activity.summarise_posting_times(Snapshot(spark, data_dir).staged())


def visual_content_per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's engagement by type of image content, counting each message once."""
    snapshot = Snapshot(spark, data_dir)
    return visual.compute_engagement_by_content(
        snapshot.messages(), snapshot.detections()
    )


def object_class_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post engagement by channel type and detected object class."""
    snapshot = Snapshot(spark, data_dir)
    return visual.compute_engagement_by_object(snapshot.staged(), snapshot.detections())


def detector_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report image category drift between stored detections and the latest detector results."""
    snapshot = Snapshot(spark, data_dir)
    return visual.compute_category_drift(
        snapshot["raw_detections"], snapshot["detector_results"]
    )


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with its thread's root post and its reply depth."""
    return resolve_thread_roots(Snapshot(spark, data_dir).messages())


def reply_thread_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reply thread's size, depth, duration and total engagement."""
    return summarise_thread_engagement(Snapshot(spark, data_dir).messages())


def channel_mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by PageRank over the mention graph, including channels not yet ingested."""
    return compute_mention_pagerank(Snapshot(spark, data_dir).messages())
