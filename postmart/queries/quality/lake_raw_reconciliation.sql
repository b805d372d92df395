-- uses: lake_records
WITH lake AS (
    FROM lake_records WHERE message_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY channel_name, message_id ORDER BY file_path, record_position
    ) = 1
), raw AS (
    FROM raw_messages WHERE message_id IS NOT NULL AND channel_name IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY channel_name, message_id)
), compared AS (
    SELECT channel_name, CASE
        WHEN row_id IS NULL THEN 'lake'
        WHEN file_path IS NULL THEN 'raw'
        WHEN lake.message_date IS DISTINCT FROM raw.message_date
            OR lake.message_text <> coalesce(raw.message_text, '') THEN 'content'
        WHEN lake.views IS DISTINCT FROM raw.views
            OR lake.forwards IS DISTINCT FROM raw.forwards THEN 'counters'
    END AS difference
    FROM lake FULL JOIN raw USING (channel_name, message_id)
)
SELECT
    channel_name,
    count(*) FILTER (difference = 'lake') AS lake_only,
    count(*) FILTER (difference = 'raw') AS raw_only,
    count(*) FILTER (difference = 'content') AS content_differs,
    count(*) FILTER (difference = 'counters') AS counters_differ,
    count(*) FILTER (difference IS NULL) AS identical
FROM compared
GROUP BY channel_name
