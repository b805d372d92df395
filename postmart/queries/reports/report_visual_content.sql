-- uses: fct_messages, dim_channels, fct_image_detections
-- Every message is paired with each of its detections. Means are in tenths.
WITH pairs AS (
    SELECT channel_key, has_image, m.view_count, image_category
    FROM fct_messages m
    LEFT JOIN (FROM fct_image_detections WHERE has_detection) USING (channel_key, message_id)
), means AS (
    SELECT channel_key, has_image, (20 * sum(view_count) + count(*)) // (2 * count(*)) AS tenths
    FROM pairs GROUP BY ALL
), figures AS (
    SELECT
        channel_key,
        count(*) FILTER (image_category = 'promotional') AS promotional_count,
        count(*) FILTER (image_category = 'product_display') AS product_display_count,
        count(*) FILTER (image_category = 'lifestyle') AS lifestyle_count,
        count(*) FILTER (image_category = 'other') AS other_count,
        max(if(has_image, tenths, 0)) AS shown,
        max(if(has_image, 0, tenths)) AS plain
    FROM pairs JOIN means USING (channel_key, has_image) GROUP BY ALL
)
SELECT
    channel_name, channel_type, total_posts AS total_messages, total_images,
    (2000 * total_images + total_posts) // (2 * total_posts) / 10 AS image_rate_pct,
    promotional_count, product_display_count, lifestyle_count, other_count,
    shown / 10 AS avg_views_with_image,
    plain / 10 AS avg_views_without_image,
    if(plain > 0, (2000 * (shown - plain) + sign(shown - plain) * plain) // (2 * plain) / 10, 0)
        AS image_views_lift_pct,
    (sum(total_images) OVER ())::BIGINT AS total_images_analyzed,
    sum(2000 * total_images + total_posts) OVER () // sum(2 * total_posts) OVER () / 10
        AS overall_image_rate_pct
FROM dim_channels JOIN figures USING (channel_key)
