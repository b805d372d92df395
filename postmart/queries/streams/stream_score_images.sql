-- uses: stand_in_boxes
WITH scored AS (
    SELECT
        file_path, (count(*) FILTER (box_position > 0))::INT AS box_count,
        max(confidence) AS top_confidence, image_category
    FROM stand_in_boxes GROUP BY ALL
)
SELECT
    file_path,
    CASE WHEN status = 'bad_name' THEN status WHEN box_count IS NULL THEN 'failed' ELSE 'scored' END
        AS status,
    box_count, top_confidence, image_category
FROM image_file_inventory LEFT JOIN scored USING (file_path)
WHERE status <> 'ignored'
