-- uses: readings
WITH latest AS (
    FROM readings WHERE views >= 0
    QUALIFY row_number() OVER (
        PARTITION BY channel_name, message_id ORDER BY fetched_at DESC, fetch_id DESC
    ) = 1
)
SELECT
    row_id, l.channel_name, l.message_id, r.views AS old_views, l.views AS new_views,
    r.forwards AS old_forwards, coalesce(l.forwards, r.forwards) AS new_forwards, fetched_at
FROM raw_messages r
JOIN latest l ON l.message_id = r.message_id AND l.channel_name = lower(trim(r.channel_name, ' '))
WHERE (scraped_at >= fetched_at) IS NOT TRUE
  AND (old_views IS DISTINCT FROM new_views OR old_forwards IS DISTINCT FROM new_forwards)
