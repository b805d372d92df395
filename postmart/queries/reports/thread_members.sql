-- uses: valid_messages
-- Walks down from the roots one level at a time. Messages on or below a circle are never reached.
WITH RECURSIVE nodes AS MATERIALIZED (
    FROM valid_messages QUALIFY row_id = min(row_id) OVER (PARTITION BY channel_name, message_id)
), walk(channel_name, message_id, root_message_id, depth) AS (
    SELECT n.channel_name, n.message_id, n.message_id, 0
    FROM nodes n
    ANTI JOIN nodes p ON p.channel_name = n.channel_name AND p.message_id = n.reply_to_msg_id
    UNION ALL
    SELECT n.channel_name, n.message_id, root_message_id, depth + 1
    FROM walk p JOIN nodes n ON p.channel_name = n.channel_name AND p.message_id = n.reply_to_msg_id
)
FROM nodes LEFT JOIN walk USING (channel_name, message_id)
