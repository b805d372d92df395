-- Raw messages that pass staging, cleaned, with their row id and the name they are listed under.
SELECT
    row_id,
    message_id,
    lower(trim(channel_name, ' ')) AS channel_name,
    lower(channel_name) AS listed_name,
    message_date,
    timezone('UTC', message_date)::DATE AS message_date_day,
    trim(message_text, ' ') AS message_text,
    coalesce(length(trim(message_text, ' ')), 0)::INT AS message_length,
    coalesce(views, 0) AS view_count,
    coalesce(forwards, 0) AS forward_count,
    coalesce(has_photo, false) AS has_image,
    coalesce(media_type, 'none') AS media_type,
    image_local_path,
    reply_to_msg_id,
    coalesce(trim(message_text, ' ') <> '', false) AS has_text,
    scraped_at,
    loaded_at
FROM raw_messages
WHERE message_id IS NOT NULL
  AND message_date <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
  AND trim(channel_name, ' ') <> ''
  AND coalesce(views, 0) >= 0
