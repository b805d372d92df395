-- uses: valid_messages
SELECT
    message_date_day,
    count(*) FILTER (loaded_at < TIMESTAMPTZ '2025-06-24 00:00:00+00') AS rows_before,
    count(*) - rows_before AS rows_added,
    sum(view_count)::BIGINT AS total_views,
    count(DISTINCT channel_name) AS channel_count,
    CASE WHEN rows_before = 0 THEN 'new' WHEN rows_added = 0 THEN 'untouched' ELSE 'extended' END
        AS change_kind
FROM valid_messages
GROUP BY message_date_day
