-- uses: fct_image_detections
WITH facts(model_name, row_key, channel_key, date_key) AS (
    SELECT 'fct_messages', message_key, channel_key, date_key FROM fct_messages
    UNION ALL
    SELECT 'fct_image_detections', detection_key, channel_key, date_key FROM fct_image_detections
), broken(model_name, column_name, row_key, is_null) AS (
    SELECT model_name, 'channel_key', row_key, channel_key IS NULL
    FROM facts ANTI JOIN dim_channels USING (channel_key)
    UNION ALL
    SELECT model_name, 'date_key', row_key, date_key IS NULL
    FROM facts ANTI JOIN dim_dates USING (date_key)
)
SELECT
    model_name, column_name, row_key, if(is_null, 'null_key', 'missing_key') AS problem,
    count(*) AS row_count
FROM broken
GROUP BY ALL
