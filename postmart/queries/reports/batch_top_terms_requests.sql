-- uses: sound_requests, term_occurrences
SELECT
    request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, term))::INT AS term_rank,
    term,
    count(*) AS mention_count,
    count(DISTINCT channel_name) AS channel_count,
    (20 * sum(view_count) + count(*)) // (2 * count(*)) / 10 AS avg_views
FROM sound_requests JOIN term_occurrences ON channel_name = coalesce(only_in, channel_name)
WHERE report = 'top_terms'
GROUP BY request_id, effective_limit, term
QUALIFY term_rank <= effective_limit
