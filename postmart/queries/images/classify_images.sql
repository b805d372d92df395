-- uses: kept_boxes, product_classes
WITH found AS (
    SELECT
        result_id, image_path, count(box_position)::INT AS box_count,
        list_sort(list_distinct(list(class_name))) AS classes
    FROM detector_results LEFT JOIN kept_boxes USING (result_id)
    WHERE error_text IS NULL
    GROUP BY result_id, image_path
)
SELECT
    found.*,
    list_contains(classes, 'person') AS has_person,
    list_has_any(classes, names) AS has_product,
    ['other', 'lifestyle', 'product_display', 'promotional'][
        1 + has_person::INT + 2 * has_product::INT]
        AS image_category
FROM found, product_classes
