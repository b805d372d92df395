-- uses: stg_messages, dim_channels, dim_dates
SELECT
    md5(message_id || '-' || channel_name) AS message_key,
    message_id, channel_key, date_key, message_text, message_length, view_count, forward_count,
    has_image, has_text, media_type, reply_to_msg_id, message_date, scraped_at, loaded_at
FROM stg_messages
LEFT JOIN dim_channels USING (channel_name)
LEFT JOIN dim_dates ON full_date = message_date_day
