-- CSV lines with their fields and a verdict.
WITH cut AS (
    SELECT *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*)?,)*')
            AS closed,
        [
            if(
                starts_with(field, '"'),
                replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
                    || regexp_replace(field, '^"([^"]|"")*"', ''),
                field
            )
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"[^,]*|[^,]*),', 1)
        ] AS f
    FROM detection_csv_lines
)
SELECT
    line_id,
    file_name,
    f[1] AS image_path,
    f[2] AS channel_name,
    if(regexp_full_match(f[3], ' *[+-]?\d+ *'), try_cast(f[3] AS BIGINT), NULL) AS message_id,
    f[4] AS detected_class,
    if(
        regexp_full_match(f[5], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
        try_cast(f[5] AS DOUBLE),
        NULL
    ) AS confidence,
    f[6] AS image_category,
    f[7] AS model_name,
    CASE
        WHEN line_text IN (
            '',
            'image_path,channel_name,message_id,detected_class,confidence,image_category,model_name'
        ) THEN 'skipped'
        WHEN len(f) < 7 OR NOT closed THEN 'short'
        WHEN message_id IS NULL THEN 'bad_id'
        WHEN isfinite(confidence) IS NOT TRUE THEN 'bad_confidence'
        ELSE 'ok'
    END AS verdict
FROM cut
