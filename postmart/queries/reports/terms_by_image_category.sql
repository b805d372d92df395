-- uses: term_occurrences, usable_detections
WITH members AS (
    SELECT image_category, m.row_id, count(*) OVER (PARTITION BY image_category)
        AS category_messages
    FROM valid_messages m JOIN usable_detections USING (channel_name, message_id)
    GROUP BY image_category, m.row_id
)
SELECT
    image_category,
    (row_number() OVER (PARTITION BY image_category ORDER BY count(DISTINCT row_id) DESC,
        term))::INT
        AS term_rank,
    term,
    count(DISTINCT row_id) AS message_count,
    category_messages,
    message_count / category_messages AS share
FROM members JOIN term_occurrences USING (row_id)
GROUP BY image_category, category_messages, term
QUALIFY term_rank <= 10
