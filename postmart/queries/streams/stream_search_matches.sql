-- uses: search_matches
SELECT
    request_id,
    count(row_id) AS match_count,
    count(DISTINCT channel_name) AS channel_count,
    coalesce(sum(view_count), 0)::BIGINT AS total_views,
    min(message_date) AS first_match_at,
    max(message_date) AS last_match_at
FROM sound_requests LEFT JOIN search_matches USING (request_id)
WHERE report = 'search'
GROUP BY request_id
