-- uses: lake_records
SELECT
    file_path, record_position, message_id, channel_name, message_date, message_text, views,
    forwards, has_photo
FROM lake_records ANTI JOIN raw_messages USING (message_id, channel_name)
QUALIFY message_id IS NULL OR row_number() OVER (
    PARTITION BY message_id, channel_name ORDER BY modified_at, file_path, record_position
) = 1
