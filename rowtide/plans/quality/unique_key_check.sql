SELECT table_name, column_name, key_value,
    count(*) AS line_count, min(line_no) AS first_line, max(line_no) AS last_line
FROM (
    SELECT table_name, 'id' AS column_name, id::VARCHAR AS key_value, line_no FROM staged_lines
    UNION ALL SELECT table_name, 'email', email, line_no FROM staged_lines
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
