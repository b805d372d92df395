-- uses: typed_messages, usable_detections
WITH pairs AS (
    SELECT *, row_number() OVER (PARTITION BY m.row_id, detected_class) = 1 AS once
    FROM usable_detections JOIN typed_messages m USING (channel_name, message_id)
    WHERE detected_class <> 'no_detection'
)
SELECT
    channel_type, detected_class,
    count(DISTINCT image_path) AS image_count,
    count(DISTINCT channel_name) AS channel_count,
    count(*) FILTER (once) AS message_count,
    avg(confidence) AS avg_confidence,
    avg(view_count) FILTER (once) AS avg_views,
    avg(forward_count) FILTER (once) AS avg_forwards
FROM pairs
GROUP BY ALL
