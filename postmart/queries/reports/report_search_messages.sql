-- uses: fct_messages, dim_channels
SELECT
    (row_number() OVER (
        ORDER BY view_count DESC, channel_name, message_id, message_date, channel_type,
            forward_count, has_image, f.message_text
    ))::INT AS match_rank,
    message_id, channel_name, message_date, f.message_text[:500] AS message_text, view_count,
    forward_count, has_image, channel_type,
    count(*) OVER () AS total_results
FROM fct_messages f JOIN dim_channels USING (channel_key)
WHERE has_text AND contains(lower(f.message_text), 'cream')
QUALIFY match_rank <= 20
