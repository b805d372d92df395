-- uses: handle_channels
SELECT *,
    strftime(timezone('UTC', message_date), '%Y-%m-%d') AS lake_day,
    coalesce(media_type = 'MessageMediaPhoto', false) AS has_photo,
    'data/raw/images/' || channel_name || '/' || message_id || '.jpg' AS image_path
FROM fetched_messages JOIN handle_channels USING (channel_handle)
