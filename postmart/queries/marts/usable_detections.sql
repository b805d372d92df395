-- Stored detections with a finite confidence of at least 0, their labels cleaned.
SELECT * REPLACE (
    lower(trim(channel_name, ' ')) AS channel_name,
    lower(trim(detected_class, ' ')) AS detected_class,
    lower(trim(image_category, ' ')) AS image_category
)
FROM raw_detections
WHERE isfinite(confidence) AND confidence >= 0
