-- uses: stream_daily_activity
WITH days AS (
    SELECT
        channel_name,
        unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY))::DATE
            AS activity_date
    FROM stream_daily_activity WHERE activity_date >= DATE '2020-01-01' GROUP BY channel_name
)
SELECT
    channel_name,
    activity_date AS full_date,
    coalesce(a.message_count, 0) AS message_count,
    coalesce(total_views, 0) AS total_views,
    coalesce(image_count, 0) AS image_count,
    coalesce(sum(a.message_count) OVER (so_far ROWS 6 PRECEDING), 0)::BIGINT AS messages_7d,
    (sum(a.message_count) OVER so_far)::BIGINT AS cumulative_messages
FROM days LEFT JOIN stream_daily_activity a USING (channel_name, activity_date)
WINDOW so_far AS (PARTITION BY channel_name ORDER BY activity_date)
