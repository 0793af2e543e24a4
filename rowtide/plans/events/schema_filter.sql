SELECT record_id, schema_name, table_name, body
FROM feed_headers
WHERE regexp_full_match(schema_name, 'public', 'i') AND table_name IS NOT NULL
