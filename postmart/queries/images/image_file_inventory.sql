WITH named AS (
    SELECT *, regexp_extract(file_path, '(?i)([^/]+)\.(jpg|jpeg|png|webp)$', 1) AS stem
        FROM image_files
)
SELECT
    file_path,
    coalesce(nullif(regexp_extract(file_path, '(?s)data/raw/images/.*'), ''), file_path)
        AS image_path,
    coalesce(string_split(file_path, '/')[-2], '') AS channel_name,
    if(regexp_full_match(stem, '[+-]?\d+'), try_cast(stem AS BIGINT), NULL) AS message_id,
    CASE WHEN stem = '' THEN 'ignored' WHEN message_id IS NULL THEN 'bad_name' ELSE 'ok' END
        AS status,
    ends_with(file_path, '.jpg') AS is_jpg,
    size_bytes
FROM named
