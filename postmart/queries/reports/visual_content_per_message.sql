-- uses: valid_messages, usable_detections
WITH verdicts AS (
    SELECT channel_name, message_id, arg_min(image_category, row_id) AS image_category
    FROM usable_detections GROUP BY ALL
), kinds AS (
    SELECT
        channel_name,
        if(has_image, coalesce(image_category, 'unscored'), 'no_image') AS content_kind,
        count(*) AS message_count, avg(view_count) AS avg_views, avg(forward_count) AS avg_forwards
    FROM valid_messages LEFT JOIN verdicts USING (channel_name, message_id)
    GROUP BY ALL
)
SELECT k.*, k.avg_views / nullif(plain.avg_views, 0) AS views_ratio
FROM kinds k LEFT JOIN (FROM kinds WHERE content_kind = 'no_image') plain USING (channel_name)
