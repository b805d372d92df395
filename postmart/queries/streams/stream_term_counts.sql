-- uses: term_occurrences
SELECT
    date_trunc('month', message_date_day)::DATE AS month_start_date, term,
    count(*) AS mention_count, count(DISTINCT row_id) AS message_count,
    sum(view_count)::BIGINT AS view_sum
FROM term_occurrences
GROUP BY ALL
