-- uses: fct_image_detections
SELECT model_name, column_name, key_value, count(*) AS row_count
FROM (
    SELECT 'dim_channels', 'channel_key', channel_key FROM dim_channels
    UNION ALL SELECT 'dim_channels', 'channel_name', channel_name FROM dim_channels
    UNION ALL SELECT 'dim_dates', 'date_key', date_key::VARCHAR FROM dim_dates
    UNION ALL SELECT 'dim_dates', 'full_date', full_date::VARCHAR FROM dim_dates
    UNION ALL SELECT 'fct_messages', 'message_key', message_key FROM fct_messages
    UNION ALL SELECT 'fct_image_detections', 'detection_key', detection_key
        FROM fct_image_detections
) AS checked(model_name, column_name, key_value)
GROUP BY ALL
HAVING count(key_value) > 1
