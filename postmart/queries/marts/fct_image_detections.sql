-- uses: enriched_detections
SELECT * EXCLUDE (row_id) FROM enriched_detections
