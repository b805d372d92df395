-- uses: term_occurrences
SELECT
    term,
    count(*) AS message_count,
    count(DISTINCT channel_name) AS channel_count,
    sum(view_count)::BIGINT AS total_views,
    (20 * sum(view_count) + count(*)) // (2 * count(*)) / 10 AS avg_views,
    min(message_date_day) AS first_day,
    max(message_date_day) AS last_day
FROM (SELECT DISTINCT * FROM term_occurrences)
GROUP BY term
