-- uses: stg_messages
-- Means are rounded in whole numbers: (200 * total + n) // (2 * n) is the mean in hundredths.
SELECT
    md5(channel_name) AS channel_key,
    channel_name,
    channel_type,
    array_to_string([
        if(regexp_matches(run, '[\pL\p{Nd}]'), upper(run[1]) || run[2:], run)
        FOR run IN regexp_extract_all(replace(channel_name, '_', ' '), '[\pL\p{Nd}]+|[^\pL\p{Nd}]+')
    ], '') AS channel_display_name,
    min(message_date_day) AS first_post_date,
    max(message_date_day) AS last_post_date,
    (last_post_date - first_post_date)::INT AS active_days,
    count(*) AS total_posts,
    ((200 * sum(view_count) + count(*)) // (2 * count(*)) / 100)::DECIMAL(12, 2) AS avg_views,
    ((200 * sum(forward_count) + sign(sum(forward_count)) * count(*)) // (2 * count(*)) / 100)
        ::DECIMAL(12, 2) AS avg_forwards,
    count(*) FILTER (has_image) AS total_images,
    count(*) FILTER (has_text) AS total_text_posts,
    TIMESTAMPTZ '2025-07-01 00:00:00+00' AS updated_at
FROM stg_messages
GROUP BY channel_name, channel_type
