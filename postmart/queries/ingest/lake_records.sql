-- uses: lake_elements
SELECT
    file_path,
    record_position,
    try_cast(e ->> 'message_id' AS BIGINT) AS message_id,
    string_split(file_path, '/')[-1][:-6] AS channel_name,
    times[1] AS message_date,
    coalesce(e ->> 'text', '') AS message_text,
    try_cast(e ->> 'views' AS INT) AS views,
    try_cast(e ->> 'forwards' AS INT) AS forwards,
    try_cast(e ->> 'reply_to_msg_id' AS BIGINT) AS reply_to_msg_id,
    e ->> 'from_id' AS from_id,
    coalesce((e ->> '$.media.has_photo') = 'true', false) AS has_photo,
    e ->> '$.media.type' AS media_type,
    e ->> '$.media.local_path' AS image_local_path,
    e ->> '_raw_channel' AS raw_channel,
    times[2] AS scraped_at,
    coalesce(string_split(file_path, '/')[-2], '') AS lake_day,
    modified_at,
    coalesce(json_array_length(e, '$.entities'), 0) AS entity_count
FROM lake_elements
QUALIFY bool_and(sound IS TRUE) OVER (PARTITION BY file_path)
