-- uses: fct_messages, dim_channels
WITH pairs AS (
    SELECT channel_key, timezone('UTC', message_date)::DATE AS activity_date, view_count, has_image
    FROM fct_messages JOIN dim_channels USING (channel_key)
), all_time AS (
    SELECT
        channel_key,
        sum(view_count)::BIGINT AS total_views,
        (2000 * count(*) FILTER (has_image) + count(*)) // (2 * count(*)) / 10 AS image_rate_pct
    FROM pairs GROUP BY ALL
), days AS (
    SELECT
        channel_key, activity_date, count(*) AS posts, sum(view_count)::BIGINT AS views,
        count(*) FILTER (has_image) AS images
    FROM pairs WHERE activity_date >= DATE '2025-06-01' GROUP BY ALL
)
SELECT
    channel_name, channel_type, total_posts, total_views,
    round(avg_views, 1)::DOUBLE AS avg_views_per_post,
    round(avg_forwards, 1)::DOUBLE AS avg_forwards_per_post,
    first_post_date, last_post_date, image_rate_pct, activity_date,
    coalesce(posts, 0) AS message_count,
    coalesce(views, 0) AS day_views,
    coalesce(images, 0) AS image_count
FROM dim_channels JOIN all_time USING (channel_key) LEFT JOIN days USING (channel_key)
