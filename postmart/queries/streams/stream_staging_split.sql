-- uses: message_faults
SELECT
    coalesce(strftime(timezone('UTC', loaded_at), '%Y-%m-%d'), 'unknown') AS load_day,
    coalesce(reasons[1], 'staged') AS outcome,
    if(len(reasons) = 0, coalesce(t.channel_type, 'Medical'), 'none') AS channel_type,
    count(*) AS row_count
FROM message_faults m
LEFT JOIN channel_types t ON t.channel_name = lower(m.channel_name)
GROUP BY ALL
