-- uses: lake_records, readings
SELECT *, false AS is_new FROM lake_records
UNION ALL BY NAME
SELECT
    lake_day, channel_name, message_id, message_date, coalesce(message_text, '') AS message_text,
    views, forwards, has_photo, if(has_photo AND download_ok, image_path, NULL) AS image_local_path,
    fetched_at AS scraped_at, attempt_id, fetch_id, true AS is_new
FROM readings ANTI JOIN lake_records USING (lake_day, channel_name, message_id)
WHERE message_date IS NOT NULL
QUALIFY attempt_id = min(attempt_id) OVER (PARTITION BY lake_day, channel_name, message_id)
