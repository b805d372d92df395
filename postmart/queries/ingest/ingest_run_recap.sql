-- uses: ingest_run_summary
SELECT
    run_id,
    (SELECT min(started_at) FROM scrape_attempts a WHERE a.run_id = s.run_id) AS started_at,
    count(*) FILTER (status = 'success') AS channels_ok,
    count(*) FILTER (status = 'error') AS channels_failed,
    coalesce(sum(total_messages), 0)::BIGINT AS total_messages,
    coalesce(sum(total_images), 0)::BIGINT AS total_images
FROM ingest_run_summary s
GROUP BY run_id
