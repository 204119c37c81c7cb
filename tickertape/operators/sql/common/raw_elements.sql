-- One row per data element of every topic message and non-empty landed line, as wire strings.
WITH sources AS (
    SELECT 'topic' AS source, "partition", "offset", "timestamp" AS broker_time, NULL AS file_name,
           NULL AS line_number, value AS bytes, try(decode(value)) AS text
    FROM feed_messages
    UNION ALL
    SELECT 'line', NULL, NULL, NULL, file_name, line_number, NULL, value
    FROM response_lines WHERE length(value) > 0
), documents AS (
    SELECT *, CASE WHEN json_type(text, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                   THEN try_cast(json_extract(text, '$.timestamp') AS BIGINT) END AS ms
    FROM sources
    WHERE text IS NOT NULL AND json_valid(text) AND json_type(text) = 'OBJECT' AND json_type(text, '$.data') = 'ARRAY'
), elements AS (
    SELECT source, "partition", "offset", broker_time, file_name, line_number, bytes, ms,
           unnest(json_extract(text, '$.data[*]')) AS el,
           unnest(generate_series(1, CAST(json_array_length(text, '$.data') AS BIGINT))) AS element
    FROM documents
)
SELECT source, "partition", "offset", broker_time, file_name, line_number, bytes, element, ms,
       json_extract_string(el, '$.id') AS id, json_extract_string(el, '$.rank') AS rank,
       json_extract_string(el, '$.symbol') AS symbol, json_extract_string(el, '$.name') AS name,
       json_extract_string(el, '$.supply') AS supply, json_extract_string(el, '$.maxSupply') AS maxSupply,
       json_extract_string(el, '$.marketCapUsd') AS marketCapUsd,
       json_extract_string(el, '$.volumeUsd24Hr') AS volumeUsd24Hr,
       json_extract_string(el, '$.priceUsd') AS priceUsd,
       json_extract_string(el, '$.changePercent24Hr') AS changePercent24Hr,
       json_extract_string(el, '$.vwap24Hr') AS vwap24Hr, json_extract_string(el, '$.explorer') AS explorer
FROM elements
