WITH cleaned AS (
    SELECT
        row_id, image_path, lower(trim(detected_class, ' ')) AS detected_class, confidence,
        lower(trim(image_category, ' ')) AS image_category
    FROM raw_detections
)
SELECT row_id, 'unusable_confidence' AS problem, * EXCLUDE (row_id) FROM cleaned
WHERE confidence < 0 OR NOT isfinite(confidence)
UNION ALL
SELECT row_id, 'confidence_above_one', * EXCLUDE (row_id) FROM cleaned
WHERE isfinite(confidence) AND confidence >= 1.00005 AND detected_class <> 'no_detection'
UNION ALL
SELECT row_id, 'unknown_category', * EXCLUDE (row_id) FROM cleaned
WHERE image_category NOT IN ('promotional', 'product_display', 'lifestyle', 'other')
