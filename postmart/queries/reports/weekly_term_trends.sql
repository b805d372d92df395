-- uses: term_occurrences
WITH weeks AS (
    SELECT date_trunc('week', message_date_day)::DATE AS week_start_date, term, count(*) AS mentions
    FROM term_occurrences GROUP BY ALL
), compared AS (
    SELECT w.*, coalesce(p.mentions, 0) AS previous_count, w.mentions - previous_count AS rise
    FROM weeks w LEFT JOIN weeks p ON p.term = w.term AND p.week_start_date = w.week_start_date - 7
)
SELECT
    week_start_date,
    (row_number() OVER (PARTITION BY week_start_date ORDER BY rise DESC, term))::INT AS term_rank,
    term, mentions AS mention_count, previous_count, rise
FROM compared
WHERE rise > 0
QUALIFY term_rank <= 10
