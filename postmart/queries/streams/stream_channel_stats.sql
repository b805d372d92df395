-- uses: dim_channels
WITH latest AS (
    SELECT channel_name, channel_type, last(message_id ORDER BY message_date, message_id)
        AS latest_message_id
    FROM stg_messages GROUP BY ALL
)
SELECT dim_channels.* EXCLUDE (channel_display_name, active_days, updated_at), latest_message_id
FROM dim_channels JOIN latest USING (channel_name, channel_type)
