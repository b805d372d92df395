-- uses: read_lake_records
SELECT *
FROM read_lake_records ANTI JOIN raw_messages USING (message_id, channel_name)
QUALIFY message_id IS NULL
    OR row_number() OVER (
        PARTITION BY message_id, channel_name ORDER BY file_path, record_position
    ) = 1
