-- uses: stg_messages
WITH periods AS (
    SELECT *, unnest([
        strftime(message_date_day, '%Y-%m'),
        strftime(message_date_day, '%Y-Q') || quarter(message_date_day),
        strftime(message_date_day, '%Y'),
        'all'
    ]) AS period_label
    FROM stg_messages
)
SELECT
    coalesce(channel_type, 'all') AS channel_type,
    period_label,
    count(*) AS message_count,
    count(DISTINCT channel_name) AS channel_count,
    sum(view_count)::BIGINT AS total_views,
    sum(forward_count)::BIGINT AS total_forwards,
    count(*) FILTER (has_image) AS image_count,
    count(*) FILTER (isodow(message_date_day) > 5) AS weekend_count,
    avg(view_count) AS avg_views
FROM periods
GROUP BY GROUPING SETS ((period_label, periods.channel_type), (period_label))
