-- Valid JSON lines as message bytes, unchanged.
SELECT file_name, line_number, encode(value) AS value
FROM response_lines
WHERE length(value) > 0 AND json_valid(value)
