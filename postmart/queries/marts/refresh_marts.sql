-- uses: run_data_tests
SELECT
    model_name,
    if(model_name = 'stg_messages', 'view', 'table') AS stored_as,
    CASE model_name
        WHEN 'stg_messages' THEN (SELECT count(*) FROM stg_messages)
        WHEN 'dim_channels' THEN (SELECT count(*) FROM dim_channels)
        WHEN 'dim_dates' THEN (SELECT count(*) FROM dim_dates)
        WHEN 'fct_messages' THEN (SELECT count(*) FROM fct_messages)
        ELSE (SELECT count(*) FROM fct_image_detections)
    END AS row_count,
    count(*) AS tests_run,
    count(*) FILTER (NOT passed) AS tests_failed,
    (SELECT if(bool_and(passed), 'success', 'failed') FROM run_data_tests) AS run_status
FROM run_data_tests
GROUP BY model_name
