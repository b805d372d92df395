-- Each table's tests are the entries of a map from "<test> <column>" to its failures.
WITH messages AS (
    SELECT *,
        row_number() OVER (PARTITION BY message_id, channel_name) AS copy,
        EXISTS (
            FROM raw_messages p
                WHERE p.channel_name = m.channel_name AND p.message_id = m.reply_to_msg_id
        ) AS has_parent
    FROM raw_messages m
), detections AS (
    SELECT *,
        EXISTS (
            FROM raw_messages m
                WHERE m.channel_name = d.channel_name AND m.message_id = d.message_id
        ) AS has_message
    FROM raw_detections d
), counted(table_name, tests) AS (
    SELECT 'raw_messages', MAP {
        'not_null message_id': count(*) - count(message_id),
        'not_null channel_name': count(*) - count(channel_name),
        'not_null message_date': count(*) - count(message_date),
        'unique message_id': count(message_id || channel_name) FILTER (copy = 2),
        'no_future message_date': count(*)
            FILTER (message_date > TIMESTAMPTZ '2025-07-01 00:00:00+00'),
        'non_negative views': count(*) FILTER (views < 0),
        'non_negative forwards': count(*) FILTER (forwards < 0),
        'relationships reply_to_msg_id': count(reply_to_msg_id || channel_name)
            FILTER (NOT has_parent)
    } FROM messages
    UNION ALL
    SELECT 'raw_detections', MAP {
        'relationships message_id': count(*) FILTER (NOT has_message),
        'accepted_values image_category': count(DISTINCT image_category)
            FILTER (image_category NOT IN ('promotional', 'product_display', 'lifestyle', 'other')),
        'in_range confidence':
            count(*) FILTER (detected_class <> 'no_detection' AND confidence NOT BETWEEN 0 AND 1)
    } FROM detections
)
SELECT
    table_name,
    split_part(test.key, ' ', 1) AS test_name,
    split_part(test.key, ' ', 2) AS column_name,
    test.value AS failures,
    test.value = 0 AS passed
FROM (SELECT table_name, unnest(map_entries(tests)) AS test FROM counted)
