-- uses: valid_messages
SELECT
    channel_name,
    (row_number() OVER (
        PARTITION BY channel_name ORDER BY message_date DESC, message_id DESC, row_id DESC
    ))::INT AS recency_rank,
    row_id, message_id, message_date, view_count
FROM valid_messages
QUALIFY recency_rank <= 500
