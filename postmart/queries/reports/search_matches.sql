-- uses: sound_requests, valid_messages
SELECT request_id, effective_limit, m.*
FROM sound_requests
JOIN valid_messages m
    ON lower(message_text) LIKE '%' || lower(query_text) || '%' ESCAPE '\'
    AND channel_name = coalesce(only_in, channel_name)
WHERE report = 'search' AND has_text
