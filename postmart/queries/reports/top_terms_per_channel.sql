-- uses: term_occurrences
SELECT
    channel_name,
    (row_number() OVER (PARTITION BY channel_name ORDER BY count(*) DESC, term))::INT AS term_rank,
    term,
    count(*) AS mention_count,
    (20 * sum(view_count) + count(*)) // (2 * count(*)) / 10 AS avg_views,
    (sum(count(*)) OVER (PARTITION BY term))::BIGINT AS overall_mentions
FROM term_occurrences
GROUP BY channel_name, term
QUALIFY term_rank <= 10
