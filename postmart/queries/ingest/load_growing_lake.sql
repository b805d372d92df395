-- uses: lake_records, lake_load_stats, readings
WITH targets AS (
    SELECT
        string_split(file_path, '/')[-2] AS lake_day,
        string_split(file_path, '/')[-1][:-6] AS channel_name,
        min(file_path) AS target,
        arg_min(record_count, file_path) AS held
    FROM lake_load_stats WHERE status <> 'error' GROUP BY 1, 2
), added AS (
    SELECT *, if(fetched_at < TIMESTAMPTZ '2025-06-27 06:00:00+00', 2, 3) AS load_no
    FROM readings ANTI JOIN lake_records USING (lake_day, channel_name, message_id)
    WHERE message_date IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY lake_day, channel_name, message_id ORDER BY load_no, attempt_id
    ) = 1
), grown AS (
    SELECT
        load_no,
        coalesce(target, format('data/raw/messages/{}/{}.json', lake_day, channel_name))
            AS file_path,
        (coalesce(held, 0) - 1 + row_number() OVER (
            PARTITION BY lake_day, channel_name ORDER BY load_no, attempt_id, fetch_id
        ))::INT AS record_position,
        message_id, channel_name, message_date, coalesce(message_text, '') AS message_text,
        views, forwards, has_photo
    FROM added LEFT JOIN targets USING (lake_day, channel_name)
    UNION ALL
    SELECT
        1, file_path, record_position, message_id, channel_name, message_date, message_text,
        views, forwards, has_photo
    FROM lake_records
)
FROM grown ANTI JOIN raw_messages USING (message_id, channel_name)
QUALIFY message_id IS NULL OR row_number() OVER (
    PARTITION BY message_id, channel_name ORDER BY load_no, file_path, record_position
) = 1
