-- uses: search_matches
SELECT
    request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY view_count DESC, row_id))::INT
        AS match_rank,
    row_id, channel_name, message_id, view_count, message_text[:500] AS message_text,
    count(*) OVER (PARTITION BY request_id) AS total_results
FROM search_matches
QUALIFY match_rank <= effective_limit
