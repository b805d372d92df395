-- uses: valid_messages
SELECT
    channel_name, message_date_day AS activity_date, count(*) AS message_count,
    sum(view_count)::BIGINT AS total_views, count(*) FILTER (has_image) AS image_count
FROM valid_messages
GROUP BY ALL
