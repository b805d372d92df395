-- uses: inserted_lake_records
WITH counted AS (
    SELECT *,
        (SELECT count(*) FROM read_lake_records r WHERE r.file_path = f.file_path) AS record_count,
        (SELECT count(*) FROM inserted_lake_records i WHERE i.file_path = f.file_path) AS inserted
    FROM lake_files f
    WHERE ends_with(file_path, '.json')
)
SELECT
    file_path,
    CASE
        WHEN record_count > 0 THEN 'loaded'
        WHEN regexp_full_match(content, '\s*\[\s*\]\s*') THEN 'empty'
        ELSE 'error'
    END AS status,
    record_count, inserted, record_count - inserted AS skipped
FROM counted
