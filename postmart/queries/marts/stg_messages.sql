-- uses: typed_messages
SELECT
    message_id, channel_name, message_date, message_date_day, message_text, message_length,
    view_count, forward_count, has_image, media_type, image_local_path, reply_to_msg_id,
    channel_type, has_text, scraped_at, loaded_at
FROM typed_messages
