WITH files AS (
    SELECT *, string_split(file_path, '/')[-1] AS name, try(json_type(content)) IS NOT DISTINCT
        FROM 'OBJECT' AS readable
    FROM summary_files
    WHERE starts_with(name, 'scrape_summary_') AND ends_with(name, '.json')
), entries AS (
    SELECT file_path, e.value AS e, e.type
    FROM files, json_each(if(readable, content, '{}')) AS e
    QUALIFY e.id = max(e.id) OVER (PARTITION BY file_path, e.key)
), outcomes AS (
    SELECT file_path, (e ->> 'status') IS NOT DISTINCT FROM 'success' AS ok, [
        if(json_type(n) IN ('BIGINT', 'UBIGINT'), try_cast(n AS BIGINT), 0)
        FOR n IN [e -> 'total_messages', e -> 'total_images']
    ] AS totals
    FROM entries WHERE type = 'OBJECT'
)
SELECT
    file_path,
    readable,
    count(*) FILTER (ok) AS channels_ok,
    count(*) FILTER (NOT ok) AS channels_failed,
    coalesce(sum(totals[1]), 0)::BIGINT AS total_messages,
    coalesce(sum(totals[2]), 0)::BIGINT AS total_images,
    row_number() OVER (ORDER BY name DESC, file_path DESC) = 1 AS is_latest
FROM files LEFT JOIN outcomes USING (file_path)
GROUP BY file_path, name, readable
