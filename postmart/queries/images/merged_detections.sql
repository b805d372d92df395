-- uses: export_detection_rows
WITH first_boxes AS (
    FROM export_detection_rows
    QUALIFY box_position = min(box_position) OVER (PARTITION BY result_id, detected_class)
), incoming AS (
    SELECT
        image_path, detected_class, channel_name, message_id,
        arg_max(confidence, result_id) AS confidence,
        arg_max(image_category, result_id) AS image_category,
        arg_min(model_name, result_id) AS model_name,
        max(result_id) AS last_result_id
    FROM first_boxes GROUP BY ALL
), stored AS (
    FROM raw_detections QUALIFY row_id = min(row_id) OVER (PARTITION BY image_path, detected_class)
)
SELECT
    image_path,
    coalesce(s.channel_name, i.channel_name) AS channel_name,
    coalesce(s.message_id, i.message_id) AS message_id,
    detected_class,
    coalesce(i.confidence, s.confidence) AS confidence,
    coalesce(i.image_category, s.image_category) AS image_category,
    coalesce(s.model_name, i.model_name) AS model_name,
    if(last_result_id IS NULL, detected_at, TIMESTAMPTZ '2025-07-01 00:00:00+00') AS detected_at,
    last_result_id,
    CASE WHEN row_id IS NULL THEN 'inserted' WHEN last_result_id IS NULL THEN 'kept'
        ELSE 'updated' END
        AS change_kind
FROM stored s FULL JOIN incoming i USING (image_path, detected_class)
