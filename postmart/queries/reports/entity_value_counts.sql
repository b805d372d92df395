-- uses: readings
-- A character that takes two UTF-16 units gets the non-character U+FFFF behind it as its second.
WITH latest AS (
    SELECT
        channel_name, message_id, entities,
        regexp_replace(message_text, '[\x{10000}-\x{10FFFF}]', '\0' || chr(65535), 'g') AS units
    FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY channel_name, message_id ORDER BY fetched_at DESC, fetch_id DESC
    ) = 1
), spans AS (
    SELECT *, e.offset::BIGINT + 1 AS first_unit, first_unit + e.length AS next_unit
    FROM (SELECT *, unnest(entities) AS e FROM latest)
)
SELECT
    e.type AS entity_type,
    lower(replace(units[first_unit : next_unit - 1], chr(65535), '')) AS entity_value,
    count(*) AS span_count,
    count(DISTINCT (channel_name, message_id)) AS message_count,
    count(DISTINCT channel_name) AS channel_count
FROM spans
WHERE e.type IN ('MessageEntityHashtag', 'MessageEntityMention', 'MessageEntityUrl')
  AND e.offset >= 0 AND e.length > 0 AND next_unit <= length(units) + 1
  AND chr(65535) NOT IN (units[first_unit], units[next_unit])
GROUP BY ALL
