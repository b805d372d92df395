-- uses: inserted_lake_records
SELECT * EXCLUDE (row_id), false AS is_new FROM raw_messages
UNION ALL
SELECT * EXCLUDE (file_path, record_position), TIMESTAMPTZ '2025-07-01 00:00:00+00', true
FROM inserted_lake_records
