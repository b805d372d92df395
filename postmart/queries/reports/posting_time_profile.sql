-- uses: stg_messages
SELECT
    channel_type,
    dayofweek(message_date_day)::INT AS day_of_week,
    hour(timezone('UTC', message_date))::INT AS hour_of_day,
    count(*) AS message_count,
    count(*) / sum(count(*)) OVER (PARTITION BY channel_type) AS share,
    avg(view_count) AS avg_views,
    median(view_count::DOUBLE) AS median_views
FROM stg_messages
GROUP BY channel_type, day_of_week, hour_of_day
