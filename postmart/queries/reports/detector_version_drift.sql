-- uses: classify_images
WITH stored AS (
    SELECT
        image_path, arg_min(model_name, row_id) AS old_model,
        arg_min(lower(trim(image_category, ' ')), row_id) AS old_category
    FROM raw_detections GROUP BY ALL
), newest AS (
    SELECT
        image_path, arg_max(model_name, result_id) AS new_model,
        arg_max(image_category, result_id) AS new_category
    FROM detector_results JOIN classify_images USING (result_id, image_path) GROUP BY ALL
)
SELECT
    old_model, new_model, old_category, new_category, count(*) AS image_count,
    count(*) / sum(count(*)) OVER (PARTITION BY old_model, new_model, old_category) AS share
FROM stored JOIN newest USING (image_path)
GROUP BY old_model, new_model, old_category, new_category
