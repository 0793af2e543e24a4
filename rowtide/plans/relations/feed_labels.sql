-- Each record's operation and table as text that is never null.
SELECT record_id,
    CASE coalesce(json_type(doc, '$.op'), 'MISSING')
        WHEN 'MISSING' THEN 'unknown' WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN ''
        ELSE doc ->> '$.op' END AS operation,
    CASE coalesce(json_type(doc, '$.source.table'), 'MISSING')
        WHEN 'MISSING' THEN 'unknown' WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN ''
        ELSE doc ->> '$.source.table' END AS table_name
FROM feed_documents
