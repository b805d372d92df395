-- The elements of every .json file that is an array, each with whether it is a sound record.
WITH arrays AS (
    SELECT file_path, modified_at, try(json_extract(content, '$[*]')) AS elements
    FROM lake_files
    WHERE ends_with(file_path, '.json') AND try(json_type(content)) = 'ARRAY'
), elements AS (
    SELECT
        file_path, modified_at, unnest(elements) AS e,
        (generate_subscripts(elements, 1) - 1)::INT AS record_position
    FROM arrays
), timed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(t,
            '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(if(regexp_matches(t[20:], '[Z+-]'), t, t || 'Z') AS TIMESTAMPTZ)
        END
        FOR t IN [e ->> 'date', e ->> '_scraped_at']
    ] AS times
    FROM elements
)
SELECT *,
    json_type(e) = 'OBJECT'
    AND ((e ->> 'date') IS NULL OR times[1] IS NOT NULL)
    AND ((e ->> '_scraped_at') IS NULL OR times[2] IS NOT NULL)
    AND coalesce(json_type(e, '$.media'), 'NULL') IN ('NULL', 'OBJECT')
    AND coalesce(json_type(e, '$.media.has_photo'), 'NULL') IN ('NULL', 'BOOLEAN')
    AND list_has_all(['NULL', 'VARCHAR'], json_type(
        e, ['$.text', '$.from_id', '$._raw_channel', '$.media.type', '$.media.local_path']
    ))
    AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(
        e, ['$.message_id', '$.reply_to_msg_id', '$.views', '$.forwards']
    ))
    AND list_bool_and([
        n IS NULL OR try_cast(n AS BIGINT) IS NOT NULL
        FOR n IN [e ->> 'message_id', e ->> 'reply_to_msg_id']
    ])
    AND list_bool_and([
        n IS NULL OR try_cast(n AS INT) IS NOT NULL FOR n IN [e ->> 'views', e ->> 'forwards']
    ]) AS sound
FROM timed
