-- uses: usable_detections, dim_channels, fct_messages
SELECT
    row_id,
    md5(image_path || '-' || detected_class) AS detection_key,
    message_id, channel_key, date_key, image_path, channel_name, detected_class,
    coalesce(round(try_cast(confidence::VARCHAR AS DECIMAL(38, 24)), 4)::DOUBLE, confidence)
        AS confidence_score,
    image_category,
    detected_class <> 'no_detection' AS has_detection,
    CASE
        WHEN detected_class IN ('person', 'no_detection') THEN detected_class
        -- The objects that count as products.
        WHEN detected_class IN (
            'bottle', 'cup', 'bowl', 'vase', 'book', 'scissors', 'toothbrush', 'hair drier',
            'handbag', 'backpack', 'suitcase', 'umbrella', 'laptop', 'cell phone'
        ) THEN 'product_related'
        ELSE 'other_object'
    END AS object_group,
    view_count, forward_count, model_name, detected_at, channel_type
FROM usable_detections
LEFT JOIN dim_channels USING (channel_name)
LEFT JOIN fct_messages USING (channel_key, message_id)
