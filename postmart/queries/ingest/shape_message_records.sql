-- uses: readings
SELECT
    fetch_id, attempt_id, lake_day, channel_name, message_id,
    replace(strftime(timezone('UTC', message_date), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
        AS date,
    coalesce(message_text, '') AS text,
    views, forwards, reply_to_msg_id, from_id,
    {
        has_photo: has_photo,
        local_path: if(has_photo AND download_ok, image_path, NULL),
        type: media_type
    } AS media,
    coalesce(entities, []) AS entities,
    channel_handle AS _raw_channel,
    replace(strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
        AS _scraped_at
FROM readings
WHERE message_date IS NOT NULL
