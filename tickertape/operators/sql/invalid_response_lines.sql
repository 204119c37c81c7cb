-- Non-empty landed lines that are not valid JSON.
SELECT file_name, line_number, value
FROM response_lines
WHERE length(value) > 0 AND NOT json_valid(value)
