SELECT record_id, schema_name, table_name, body
FROM feed_headers
WHERE regexp_full_match(schema_name, 'public|audit', 'i')
    AND regexp_full_match(lower(schema_name || '.' || table_name), 'public[.]order_.*|.*[.]orders')
