-- uses: merged_lake
SELECT
    lake_day, channel_name, message_id, message_date, message_text, views, forwards, has_photo,
    scraped_at, is_new
FROM merged_lake
