-- uses: classify_images
SELECT
    result_id,
    coalesce(box_position, 0) AS box_position,
    image_path,
    coalesce(string_split(image_path, '/')[-2], '') AS channel_name,
    try_cast(regexp_extract(image_path, '(?i)(^|/)([+-]?\d+)\.(jpg|jpeg|png|webp)$', 2) AS BIGINT)
        AS message_id,
    coalesce(class_name, 'no_detection') AS detected_class,
    printf('%.4f', coalesce(confidence, 0))::DOUBLE AS confidence,
    image_category,
    model_name
FROM detector_results
JOIN classify_images USING (result_id, image_path)
LEFT JOIN kept_boxes USING (result_id)
WHERE message_id IS NOT NULL
