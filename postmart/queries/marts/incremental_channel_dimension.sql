-- uses: dim_channels
WITH earlier AS (
    SELECT channel_name, channel_type, count(*) AS posts
    FROM stg_messages WHERE loaded_at < TIMESTAMPTZ '2025-06-24 00:00:00+00' GROUP BY ALL
)
SELECT
    dim_channels.* EXCLUDE (channel_display_name, active_days, updated_at),
    total_posts - coalesce(posts, 0) AS posts_added,
    CASE WHEN posts IS NULL THEN 'inserted' WHEN posts_added = 0 THEN 'kept' ELSE 'updated' END
        AS change_kind
FROM dim_channels LEFT JOIN earlier USING (channel_name, channel_type)
