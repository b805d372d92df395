-- uses: merged_detections
SELECT * EXCLUDE (last_result_id) FROM merged_detections
