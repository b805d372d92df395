-- uses: sound_requests, valid_messages
SELECT
    request_id, message_date_day AS activity_date, channel_name, count(*) AS message_count,
    sum(view_count)::BIGINT AS total_views, count(*) FILTER (has_image) AS image_count
FROM sound_requests JOIN valid_messages ON channel_name = only_in
WHERE report = 'channel_activity' AND DATE '2025-07-01' - message_date_day <= effective_days
GROUP BY ALL
