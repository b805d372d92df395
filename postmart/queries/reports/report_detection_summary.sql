-- uses: fct_image_detections
WITH categories AS (
    SELECT
        image_category,
        count(DISTINCT image_path) AS image_count,
        (20 * sum(view_count) + count(view_count)) // nullif(2 * count(view_count), 0) / 10
            AS views,
        (sum(round(confidence_score * 10000)::HUGEINT) + 5 * count(*)) // (10 * count(*)) / 1000
            AS avg_confidence,
        (sum(count(DISTINCT image_path)) OVER ())::BIGINT AS total
    FROM fct_image_detections GROUP BY image_category
)
SELECT
    image_category, image_count,
    (2000 * image_count + total) // (2 * total) / 10 AS percentage,
    coalesce(views, 0) AS avg_views,
    avg_confidence,
    total AS total_images_processed,
    (SELECT min(model_name) FROM fct_image_detections) AS model_used
FROM categories
