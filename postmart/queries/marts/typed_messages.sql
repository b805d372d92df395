-- uses: valid_messages
SELECT m.*, coalesce(t.channel_type, 'Medical') AS channel_type
FROM valid_messages m
LEFT JOIN channel_types t ON t.channel_name = m.listed_name
