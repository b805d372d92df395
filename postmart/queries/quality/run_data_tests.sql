-- uses: stg_messages, dim_channels, dim_dates, fct_messages, fct_image_detections
-- Each model's tests are the entries of a map from "<test> <column>" to its failures.
WITH counted(model_name, tests) AS (
    SELECT 'stg_messages', MAP {
        'not_null message_id': count(*) - count(message_id),
        'not_null channel_name': count(*) - count(channel_name),
        'not_null message_date': count(*) - count(message_date),
        'not_null message_date_day': count(*) - count(message_date_day),
        'not_null message_length': count(*) - count(message_length),
        'not_null view_count': count(*) - count(view_count),
        'not_null forward_count': count(*) - count(forward_count),
        'not_null has_image': count(*) - count(has_image),
        'not_null channel_type': count(*) - count(channel_type),
        'accepted_values has_image': count(DISTINCT has_image)
            FILTER (has_image NOT IN (true, false)),
        'accepted_values channel_type': count(DISTINCT channel_type)
            FILTER (channel_type NOT IN ('Pharmaceutical', 'Cosmetics', 'Medical')),
        'no_future message_date': count(*)
            FILTER (message_date > TIMESTAMPTZ '2025-07-01 00:00:00+00'),
        'non_negative view_count': count(*) FILTER (view_count < 0)
    } FROM stg_messages
    UNION ALL
    SELECT 'dim_channels', MAP {
        'not_null channel_key': count(*) - count(channel_key),
        'not_null channel_name': count(*) - count(channel_name),
        'not_null channel_type': count(*) - count(channel_type),
        'not_null first_post_date': count(*) - count(first_post_date),
        'not_null last_post_date': count(*) - count(last_post_date),
        'not_null total_posts': count(*) - count(total_posts),
        'unique channel_key': count(DISTINCT channel_key) FILTER (same_key > 1),
        'unique channel_name': count(DISTINCT channel_name) FILTER (same_name > 1),
        'accepted_values channel_type': count(DISTINCT channel_type)
            FILTER (channel_type NOT IN ('Pharmaceutical', 'Cosmetics', 'Medical'))
    } FROM (
        SELECT *, count(*) OVER (PARTITION BY channel_key) AS same_key,
            count(*) OVER (PARTITION BY channel_name) AS same_name
        FROM dim_channels
    )
    UNION ALL
    SELECT 'dim_dates', MAP {
        'not_null date_key': count(*) - count(date_key),
        'not_null full_date': count(*) - count(full_date),
        'not_null is_weekend': count(*) - count(is_weekend),
        'unique date_key': count(DISTINCT date_key) FILTER (same_key > 1),
        'unique full_date': count(DISTINCT full_date) FILTER (same_day > 1)
    } FROM (
        SELECT *, count(*) OVER (PARTITION BY date_key) AS same_key,
            count(*) OVER (PARTITION BY full_date) AS same_day
        FROM dim_dates
    )
    UNION ALL
    SELECT 'fct_messages', MAP {
        'not_null message_key': count(*) - count(message_key),
        'not_null message_id': count(*) - count(message_id),
        'not_null channel_key': count(*) - count(channel_key),
        'not_null date_key': count(*) - count(date_key),
        'not_null view_count': count(*) - count(view_count),
        'not_null has_image': count(*) - count(has_image),
        'not_null message_date': count(*) - count(message_date),
        'unique message_key': count(DISTINCT message_key) FILTER (same_key > 1),
        'relationships channel_key': count(channel_key) FILTER (has_channel IS NOT TRUE),
        'relationships date_key': count(date_key) FILTER (has_day IS NOT TRUE),
        'no_orphans channel_key': count(*) FILTER (has_channel IS NOT TRUE)
    } FROM (
        SELECT *, count(*) OVER (PARTITION BY message_key) AS same_key,
            channel_key IN (SELECT channel_key FROM dim_channels) AS has_channel,
            date_key IN (SELECT date_key FROM dim_dates) AS has_day
        FROM fct_messages
    )
    UNION ALL
    SELECT 'fct_image_detections', MAP {
        'in_range confidence_score':
            count(*) FILTER (has_detection AND confidence_score NOT BETWEEN 0 AND 1)
    } FROM fct_image_detections
)
SELECT
    model_name,
    split_part(test.key, ' ', 1) AS test_name,
    split_part(test.key, ' ', 2) AS column_name,
    test.value AS failures,
    test.value = 0 AS passed
FROM (SELECT model_name, unnest(map_entries(tests)) AS test FROM counted)
