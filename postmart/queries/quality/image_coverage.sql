-- uses: valid_messages, image_file_inventory
WITH photos AS (
    SELECT DISTINCT channel_name, message_id, true AS photo FROM valid_messages WHERE has_image
), files AS (
    SELECT DISTINCT lower(trim(channel_name, ' ')) AS channel_name, message_id, true AS file
    FROM image_file_inventory WHERE status = 'ok'
), detections AS (
    SELECT DISTINCT lower(trim(channel_name, ' ')) AS channel_name, message_id, true AS scored
    FROM raw_detections
)
SELECT
    channel_name,
    count(photo) AS photo_messages,
    count(photo) FILTER (file IS NULL) AS missing_file,
    count(photo) FILTER (file AND scored IS NULL) AS unscored,
    count(photo) FILTER (file AND scored) AS complete,
    count(file) FILTER (photo IS NULL) AS orphan_files,
    count(scored) FILTER (photo IS NULL) AS orphan_scored
FROM photos
FULL JOIN files USING (channel_name, message_id)
FULL JOIN detections USING (channel_name, message_id)
GROUP BY channel_name
