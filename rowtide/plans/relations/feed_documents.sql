-- Each record with `doc`, the strict JSON value that its body starts with, or null.
WITH leading_value AS (
    SELECT *, CASE WHEN json_valid(body) THEN body ELSE left(body, list_min([
        i FOR i IN range(1, length(body))
        IF (body[i] IN ('}', ']', '"') OR body[i + 1] IN (' ', chr(9), chr(10), chr(13)))
            AND json_valid(left(body, i))
    ])) END AS text
    FROM change_feed
), repeating AS (
    SELECT DISTINCT record_id
    FROM (SELECT * FROM leading_value WHERE text IS NOT NULL), json_tree(text) node
    GROUP BY record_id, node.parent, node.key
    HAVING count(*) > 1
)
SELECT * EXCLUDE (text), CASE
    WHEN record_id NOT IN (SELECT record_id FROM repeating)
        -- DuckDB would accept trailing commas, NaN and Infinity.
        AND NOT regexp_matches(
            regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|(?i)nan|inf'
        )
    THEN text::JSON END AS doc
FROM leading_value
