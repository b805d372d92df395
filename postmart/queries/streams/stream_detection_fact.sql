-- uses: enriched_detections
SELECT
    row_id, detection_key, message_id, channel_key, date_key, detected_class, confidence_score,
    image_category, object_group, view_count, channel_type
FROM enriched_detections
