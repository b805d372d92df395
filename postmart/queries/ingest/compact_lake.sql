-- uses: lake_records
SELECT
    lake_day, channel_name,
    count(DISTINCT file_path) AS source_files,
    count(*) AS record_count,
    count(DISTINCT message_id) AS distinct_ids,
    count(*) FILTER (has_photo) AS photo_count,
    sum(entity_count)::BIGINT AS entity_count,
    sum(coalesce(views, 0))::BIGINT AS total_views
FROM lake_records
GROUP BY lake_day, channel_name
