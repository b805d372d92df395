-- uses: thread_members
SELECT
    channel_name, root_message_id,
    count(*) AS message_count,
    max(depth) AS max_depth,
    sum(view_count)::BIGINT AS total_views,
    sum(forward_count)::BIGINT AS total_forwards,
    count(*) FILTER (has_image) AS image_count,
    min(message_date) AS first_post_at,
    max(message_date) AS last_post_at,
    first(message_id ORDER BY view_count DESC, message_id) AS top_message_id
FROM thread_members
GROUP BY channel_name, root_message_id
HAVING max(depth) > 0
