-- uses: export_detection_rows
WITH counted AS (
    SELECT
        image_category, count(DISTINCT result_id) AS image_count, count(result_id)
            AS detection_rows,
        (SELECT count(DISTINCT result_id) FROM export_detection_rows) AS processed
    FROM (SELECT unnest(['promotional', 'product_display', 'lifestyle', 'other']) AS image_category)
    LEFT JOIN export_detection_rows USING (image_category)
    GROUP BY image_category
)
SELECT
    image_category, image_count, detection_rows,
    (2000 * image_count + processed) // (2 * greatest(processed, 1)) / 10 AS share_pct,
    processed AS images_processed,
    (SELECT count(*) FROM detector_results) - processed AS images_skipped
FROM counted
