-- uses: merged_detections
SELECT * EXCLUDE (change_kind) FROM merged_detections
