-- The channel that each typed handle stands for.
SELECT
    channel_handle,
    lower(ltrim(
        regexp_replace(channel_handle, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '',
            'g'), '@'
    )) AS channel_name
FROM (SELECT channel_handle FROM fetched_messages UNION SELECT channel_handle FROM scrape_attempts)
