-- uses: image_file_inventory, product_classes
-- The stand-in detector's kept boxes; a scored image without any has one placeholder row.
WITH scored AS (
    SELECT
        file_path, image_path, channel_name, message_id,
        [('0x' || sha256(content)[2 * i + 1 : 2 * i + 2])::INT FOR i IN range(9)] AS d
    FROM image_file_inventory JOIN image_files USING (file_path)
    WHERE status = 'ok' AND hex(content)[:4] IN ('FFD8', '8950', '5249')
), boxes AS (
    SELECT
        file_path,
        i::INT AS box_position,
        ['person', 'person', 'bottle', 'cup', 'tie', 'cell phone', 'chair', 'car'][1 + d[2 * i] % 8]
            AS class_name,
        round(d[2 * i + 1] / 255, 4) AS confidence
    FROM (SELECT file_path, d, unnest(generate_series(1, d[1] % 5)) AS i FROM scored)
    WHERE d[2 * i + 1] / 255 >= 0.25
)
SELECT
    file_path, image_path, channel_name, message_id,
    coalesce(box_position, 0) AS box_position,
    coalesce(class_name, 'no_detection') AS detected_class,
    coalesce(confidence, 0) AS confidence,
    ['other', 'lifestyle', 'product_display', 'promotional'][
        1 + max(if(class_name = 'person', 1, 0)) OVER (PARTITION BY file_path)
        + max(if(list_contains(names, class_name), 2, 0)) OVER (PARTITION BY file_path)
    ] AS image_category,
    'stand_in' AS model_name
FROM scored LEFT JOIN boxes USING (file_path), product_classes
