-- uses: parsed_csv_lines
SELECT
    file_name,
    count(*) FILTER (verdict <> 'skipped') AS data_lines,
    count(*) FILTER (verdict = 'short') AS short_lines,
    count(*) FILTER (verdict = 'bad_id') AS bad_id_lines,
    count(*) FILTER (verdict = 'bad_confidence') AS bad_confidence_lines,
    min(line_id) FILTER (verdict NOT IN ('skipped', 'ok')) AS first_bad_line_id,
    first_bad_line_id IS NULL AS loadable
FROM parsed_csv_lines
GROUP BY file_name
