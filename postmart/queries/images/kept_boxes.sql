-- The boxes of the detector's results that have a class and reach the confidence floor.
SELECT result_id, box_position::INT AS box_position, box.class_name, box.confidence
FROM (
    SELECT result_id, unnest(boxes) AS box, generate_subscripts(boxes, 1) AS box_position
    FROM detector_results
)
WHERE box.class_name IS NOT NULL AND isfinite(box.confidence) AND box.confidence >= 0.25
