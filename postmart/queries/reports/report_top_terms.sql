-- uses: term_occurrences
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, term))::INT AS term_rank,
    term,
    count(*) AS mention_count,
    count(DISTINCT channel_name) AS channel_count,
    (20 * sum(view_count) + count(*)) // (2 * count(*)) / 10 AS avg_views
FROM term_occurrences
GROUP BY term
QUALIFY term_rank <= 10
