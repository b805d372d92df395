-- uses: lake_records
SELECT * EXCLUDE (lake_day, modified_at, entity_count) FROM lake_records
