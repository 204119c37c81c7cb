-- What refinement can make of each topic message, with element count and envelope time.
WITH decoded AS (
    SELECT "partition", "offset", value, try(decode(value)) AS text FROM feed_messages
), parsed AS (
    SELECT *, text IS NOT NULL AND json_valid(text) AS valid FROM decoded
)
SELECT "partition", "offset", value,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN NOT valid THEN 'not_json'
            WHEN json_type(text) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(text, '$.data') = 'ARRAY' AND json_array_length(text, '$.data') > 0 THEN 'ok'
            WHEN json_type(text, '$.data') = 'ARRAY' THEN 'empty_data'
            WHEN json_exists(text, '$.error') THEN 'error_body'
            ELSE 'no_data' END AS outcome,
       CAST(CASE WHEN valid AND json_type(text) = 'OBJECT' AND json_type(text, '$.data') = 'ARRAY'
                 THEN json_array_length(text, '$.data') ELSE 0 END AS INTEGER) AS elements,
       CASE WHEN valid AND json_type(text) = 'OBJECT' AND json_type(text, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract(text, '$.timestamp') AS BIGINT) END AS envelope_ms
FROM parsed
