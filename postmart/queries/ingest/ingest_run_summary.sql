-- uses: readings
WITH last_attempts AS (
    SELECT *, error_reason IS NULL AS ok FROM scrape_attempts
    QUALIFY attempt_id = max(attempt_id) OVER (PARTITION BY run_id, channel_handle)
)
SELECT
    run_id,
    a.channel_handle,
    if(ok, 'success', 'error') AS status,
    error_reason AS reason,
    if(ok, count(message_date), NULL) AS total_messages,
    if(ok, count(message_date) FILTER (has_photo AND download_ok), NULL) AS total_images,
    if(ok, count(fetch_id) - count(message_date), NULL) AS error_count,
    if(ok, list_sort(list_distinct(list(lake_day))), NULL) AS dates_scraped
FROM last_attempts a LEFT JOIN readings USING (attempt_id)
GROUP BY run_id, a.channel_handle, ok, error_reason
