-- uses: merged_lake
SELECT
    message_id, channel_name, message_date, message_text, views, forwards, has_photo,
    image_local_path, scraped_at, if(is_new, 'fetched', 'lake') AS origin
FROM merged_lake ANTI JOIN raw_messages USING (message_id, channel_name)
QUALIFY message_id IS NULL OR row_number() OVER (
    PARTITION BY message_id, channel_name
    ORDER BY is_new, file_path, record_position, attempt_id, fetch_id
) = 1
