-- uses: run_summary_totals, ingest_run_recap
WITH written AS (
    SELECT
        format('logs/scrape_summary_{}_{}.json', strftime(ended, '%Y%m%d_%H%M%S'), run_id)
            AS file_path,
        run_id, true AS readable, channels_ok, channels_failed, total_messages, total_images
    FROM ingest_run_recap
    JOIN (SELECT run_id, timezone('UTC', max(started_at)) AS ended FROM scrape_attempts GROUP BY 1)
        USING (run_id)
), folder AS (
    FROM written
    UNION ALL BY NAME
    SELECT * EXCLUDE (is_latest) FROM run_summary_totals ANTI JOIN written USING (file_path)
)
SELECT *,
    row_number() OVER (ORDER BY string_split(file_path, '/')[-1] DESC, file_path DESC) = 1
        AS is_latest
FROM folder
