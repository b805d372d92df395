-- uses: validate_detection_csv
SELECT
    image_path, channel_name, message_id, detected_class, confidence, image_category, model_name,
    TIMESTAMPTZ '2025-07-01 00:00:00+00' AS detected_at
FROM parsed_csv_lines JOIN validate_detection_csv USING (file_name)
WHERE loadable AND verdict = 'ok'
QUALIFY line_id = min(line_id) OVER (PARTITION BY image_path, detected_class)
