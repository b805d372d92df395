-- uses: fct_image_detections
WITH fact AS (
    SELECT *, count(*) OVER (PARTITION BY detection_key) AS same_key,
        channel_key IN (SELECT channel_key FROM dim_channels) AS has_channel,
        date_key IN (SELECT date_key FROM dim_dates) AS has_day
    FROM fct_image_detections
), counted AS (
    SELECT MAP {
        'not_null detection_key': count(*) - count(detection_key),
        'not_null channel_key': count(*) - count(channel_key),
        'not_null date_key': count(*) - count(date_key),
        'not_null image_category': count(*) - count(image_category),
        'unique detection_key': count(DISTINCT detection_key) FILTER (same_key > 1),
        'relationships channel_key': count(channel_key) FILTER (NOT has_channel),
        'relationships date_key': count(date_key) FILTER (NOT has_day),
        'accepted_values image_category': count(DISTINCT image_category)
            FILTER (image_category NOT IN ('promotional', 'product_display', 'lifestyle', 'other'))
    } AS tests FROM fact
)
SELECT
    split_part(test.key, ' ', 1) AS test_name,
    split_part(test.key, ' ', 2) AS column_name,
    test.value AS failures,
    test.value = 0 AS passed
FROM (SELECT unnest(map_entries(tests)) AS test FROM counted)
