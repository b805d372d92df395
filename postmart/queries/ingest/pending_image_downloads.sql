-- uses: readings, image_file_inventory
SELECT
    channel_name, message_id, image_path,
    count(DISTINCT fetch_id) AS times_seen,
    count(DISTINCT fetch_id) FILTER (download_ok IS NOT TRUE) AS failed_downloads,
    max(fetched_at) AS last_seen_at
FROM readings ANTI JOIN image_file_inventory USING (image_path)
WHERE has_photo AND message_date IS NOT NULL
GROUP BY ALL
