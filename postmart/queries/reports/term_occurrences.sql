-- uses: valid_messages, stop_words
SELECT row_id, channel_name, message_id, message_date_day, view_count, lower(word) AS term
FROM (SELECT *, unnest(regexp_extract_all(message_text, '[A-Za-z0-9]{4,}')) AS word
    FROM valid_messages)
ANTI JOIN stop_words ON stop_words.term = lower(word)
