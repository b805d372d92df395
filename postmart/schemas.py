"""Explicit schemas as DDL strings. The library never infers a schema from data."""

from functools import cache

from pyspark.sql.types import StructType

MEDIA = "struct<has_photo: boolean, local_path: string, type: string>"
ENTITIES = "array<struct<type: string, offset: int, length: int>>"
BOXES = "array<struct<class_name: string, confidence: double>>"

# Warehouse inputs.

SCRAPE_ATTEMPTS = """
    attempt_id bigint, run_id bigint, started_at timestamp, channel_handle string,
    error_reason string"""

FETCHED_MESSAGES = f"""
    fetch_id bigint, attempt_id bigint, channel_handle string, message_id bigint,
    message_date timestamp, message_text string, views int, forwards int, reply_to_msg_id bigint,
    from_id string, media_type string, download_ok boolean, entities {ENTITIES},
    fetched_at timestamp"""

LAKE_FILES = "file_path string, modified_at timestamp, content string"

SUMMARY_FILES = "file_path string, content string"

IMAGE_FILES = (
    "file_path string, modified_at timestamp, size_bytes bigint, content binary"
)

DETECTOR_RESULTS = f"""
    result_id bigint, image_path string, model_name string, scored_at timestamp,
    error_text string, boxes {BOXES}"""

DETECTION_CSV_LINES = "line_id bigint, file_name string, line_text string"

CHANNEL_TYPES = "channel_name string, channel_type string"

REPORT_REQUESTS = """
    request_id bigint, report string, channel string, query_text string, row_limit int,
    day_count int"""

# The lake and the raw layer.

LAKE_RECORDS = f"""
    fetch_id bigint, attempt_id bigint, lake_day string, channel_name string, message_id bigint,
    date string, text string, views int, forwards int, reply_to_msg_id bigint, from_id string,
    media {MEDIA}, entities {ENTITIES}, _raw_channel string, _scraped_at string"""

COMPACTED_LAKE = f"""
    lake_day string, channel_name string, file_path string, record_position int,
    message_id bigint, message_date timestamp, text string, views int, forwards int,
    reply_to_msg_id bigint, from_id string, media {MEDIA}, entities {ENTITIES},
    raw_channel string, scraped_at timestamp"""

RAW_MESSAGES = """
    row_id bigint, message_id bigint, channel_name string, message_date timestamp,
    message_text string, views int, forwards int, reply_to_msg_id bigint, from_id string,
    has_photo boolean, media_type string, image_local_path string, raw_channel string,
    scraped_at timestamp, loaded_at timestamp"""

STORED_MESSAGES = (
    f"{RAW_MESSAGES}, origin string, file_path string, record_position int"
)

DETECTION_ROWS = """
    image_path string, channel_name string, message_id bigint, detected_class string,
    confidence double, image_category string, model_name string"""

RAW_DETECTIONS = f"row_id bigint, {DETECTION_ROWS}, detected_at timestamp"

STORED_DETECTIONS = f"{RAW_DETECTIONS}, first_result_id bigint, last_result_id bigint"

IMAGE_SCORES = f"""
    file_path string, image_path string, channel_name string, message_id bigint, status string,
    model_name string, error_text string, boxes {BOXES}"""

# Staging and the star schema.

STG_MESSAGES = """
    message_id bigint, channel_name string, message_date timestamp, message_date_day date,
    message_text string, message_length int, view_count int, forward_count int,
    has_image boolean, media_type string, image_local_path string, reply_to_msg_id bigint,
    channel_type string, has_text boolean, scraped_at timestamp, loaded_at timestamp"""

# Daily partitions are immutable, so they omit channel_type, which is maintained manually.
MESSAGES_BY_DAY = """
    message_id bigint, channel_name string, message_date timestamp, message_date_day date,
    message_text string, message_length int, view_count int, forward_count int,
    has_image boolean, media_type string, image_local_path string, reply_to_msg_id bigint,
    has_text boolean, scraped_at timestamp, loaded_at timestamp"""

DIM_CHANNELS = """
    channel_key string, channel_name string, channel_type string, channel_display_name string,
    first_post_date date, last_post_date date, active_days int, total_posts bigint,
    avg_views decimal(12,2), avg_forwards decimal(12,2), total_images bigint,
    total_text_posts bigint, updated_at timestamp, view_sum bigint, forward_sum bigint"""

DIM_DATES = """
    date_key int, full_date date, day_of_month int, day_of_week int, day_name string,
    day_name_short string, week_of_year int, week_start_date date, month_number int,
    month_name string, month_name_short string, month_start_date date, quarter_number int,
    quarter_name string, quarter_start_date date, year_number int, is_weekend boolean,
    is_weekday boolean, is_today boolean"""

FCT_MESSAGES = """
    message_key string, message_id bigint, channel_key string, date_key int, message_text string,
    message_length int, view_count int, forward_count int, has_image boolean, has_text boolean,
    media_type string, reply_to_msg_id bigint, message_date timestamp, scraped_at timestamp,
    loaded_at timestamp"""

FCT_IMAGE_DETECTIONS = """
    row_id bigint, detection_key string, message_id bigint, channel_key string, date_key int,
    image_path string, channel_name string, detected_class string, confidence_score double,
    image_category string, has_detection boolean, object_group string, view_count int,
    forward_count int, model_name string, detected_at timestamp, channel_type string"""

FCT_PRODUCT_OFFERS = """
    row_id bigint, offer_position int, channel_name string, message_id bigint,
    message_date timestamp, product string, strength string, form string, price double"""

# Logs and rejected records.

RUN_SUMMARY = """
    map<string, struct<status: string, reason: string, total_messages: bigint,
        total_images: bigint, errors: bigint, dates_scraped: array<string>>>"""

LOAD_LOG = """
    file_path string, modified_at timestamp, size_bytes bigint, status string,
    record_count bigint, inserted bigint, skipped bigint"""

BAD_LAKE_FILES = "file_path string"

CSV_LOG = """
    file_name string, data_lines bigint, short_lines bigint, bad_id_lines bigint,
    bad_confidence_lines bigint, first_bad_line string, loadable boolean"""

QUARANTINE = f"{RAW_MESSAGES}, reason string, seconds_ahead bigint"

# Tables maintained incrementally by streaming jobs and sketches.

DAILY_ACTIVITY = """
    channel_name string, activity_date date, message_count bigint, total_views bigint,
    image_count bigint"""

LIVE_CHANNELS = (
    f"{DIM_CHANNELS}, latest struct<message_date: timestamp, message_id: bigint>"
)

MONTHLY_TERMS = """
    month_start_date date, term string, mention_count bigint, message_count bigint,
    view_sum bigint"""

SEARCH_MATCHES = """
    request_id bigint, row_id bigint, channel_name string, message_id bigint,
    message_date timestamp, view_count int"""

SEEN_READINGS = "fetch_id bigint"

LATEST_ENGAGEMENT = """
    channel_name string, message_id bigint, reading_count bigint,
    first_reading struct<fetched_at: timestamp, fetch_id: bigint, views: int>,
    last_reading struct<fetched_at: timestamp, fetch_id: bigint, views: int, forwards: int,
        message_text: string>"""

IMAGE_SKETCHES = (
    "image_category string, period_label string, detection_rows bigint, sketch binary"
)


@cache
def column_names(schema: str) -> tuple[str, ...]:
    """Return the top-level column names of a DDL schema, in order."""
    return tuple(StructType.fromDDL(schema).names)
