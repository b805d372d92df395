-- uses: readings
SELECT
    channel_name, message_id,
    count(DISTINCT fetch_id) AS reading_count,
    min(fetched_at) AS first_fetched_at,
    max(fetched_at) AS last_fetched_at,
    first(views ORDER BY fetched_at, fetch_id) AS first_views,
    last(views ORDER BY fetched_at, fetch_id) AS last_views,
    last(forwards ORDER BY fetched_at, fetch_id) AS last_forwards,
    last(message_text ORDER BY fetched_at, fetch_id) AS last_text,
    last_views::BIGINT - first_views AS view_growth
FROM readings
GROUP BY channel_name, message_id
