-- uses: valid_messages, stop_words
WITH found AS (
    SELECT
        channel_name, view_count,
        lower(unnest(regexp_extract_all(message_text, '[\pL\pM\p{Nd}]{4,}'))) AS term
    FROM valid_messages
)
SELECT
    if(regexp_full_match(term, '[[:ascii:]]+'), 'ascii', 'other') AS script_group,
    (row_number() OVER (PARTITION BY script_group ORDER BY count(*) DESC, term))::INT AS term_rank,
    term,
    count(*) AS mention_count,
    count(DISTINCT channel_name) AS channel_count,
    (20 * sum(view_count) + count(*)) // (2 * count(*)) / 10 AS avg_views
FROM found ANTI JOIN stop_words USING (term)
GROUP BY term
QUALIFY term_rank <= 50
