-- Raw messages with the list of the staging rules that they break, most basic first.
SELECT *, [reason FOR reason IN [
    if(message_id IS NULL, 'null_id', NULL),
    if(message_date IS NULL, 'null_date', NULL),
    if(message_date > TIMESTAMPTZ '2025-07-01 00:00:00+00', 'future_date', NULL),
    if(coalesce(trim(channel_name, ' '), '') = '', 'blank_channel', NULL),
    if(views < 0, 'negative_views', NULL)
] IF reason IS NOT NULL] AS reasons
FROM raw_messages
