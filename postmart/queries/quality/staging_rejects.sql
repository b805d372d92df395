-- uses: message_faults
SELECT
    row_id, reason, message_id, channel_name, message_date, views,
    CASE WHEN reason = 'future_date' THEN
        (epoch_us(message_date) - epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00')) // 1000000
    END AS seconds_ahead
FROM (SELECT *, unnest(reasons) AS reason FROM message_faults)
