-- uses: handle_channels
WITH tried AS (
    SELECT *, error_reason IS NULL AS ok,
        count(*) FILTER (error_reason IS NULL)
            OVER (PARTITION BY channel_name ORDER BY started_at DESC, attempt_id DESC)
                AS successes_since
    FROM scrape_attempts JOIN handle_channels USING (channel_handle)
), seen AS (
    SELECT channel_name, count(DISTINCT message_id) AS messages
    FROM tried JOIN fetched_messages USING (attempt_id) WHERE ok GROUP BY ALL
)
SELECT
    channel_name,
    count(*) AS attempts,
    count(error_reason) AS failed_attempts,
    count(*) FILTER (successes_since = 0) AS failures_in_a_row,
    max(started_at) FILTER (ok) AS last_success_at,
    last(error_reason ORDER BY started_at, attempt_id) FILTER (NOT ok) AS last_error,
    coalesce(max(messages), 0) AS messages_seen
FROM tried LEFT JOIN seen USING (channel_name)
GROUP BY channel_name
