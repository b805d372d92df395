-- uses: valid_messages
WITH filled AS (
    SELECT *,
        nullif(lower(channel), '') AS channel_name,
        CASE report
            WHEN 'top_terms' THEN coalesce(row_limit, 10) WHEN 'search' THEN coalesce(row_limit, 20)
        END AS effective_limit,
        CASE report WHEN 'channel_activity' THEN coalesce(day_count, 30) END AS effective_days
    FROM report_requests
)
SELECT
    request_id,
    CASE
        WHEN coalesce(report, '') NOT IN (
            'top_terms', 'channel_activity', 'search', 'visual_content', 'detection_summary'
        ) THEN 'unknown_report'
        WHEN report = 'search' AND length(coalesce(query_text, '')) NOT BETWEEN 2 AND 100
            THEN 'bad_query'
        WHEN effective_limit NOT BETWEEN 1 AND if(report = 'search', 100, 50) THEN 'bad_limit'
        WHEN effective_days NOT BETWEEN 1 AND 365 THEN 'bad_days'
        WHEN report = 'channel_activity'
            AND (channel_name IN (SELECT channel_name FROM valid_messages)) IS NOT TRUE
            THEN 'unknown_channel'
        ELSE 'ok'
    END AS status,
    channel_name, effective_limit, effective_days
FROM filled
