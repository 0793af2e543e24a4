SELECT record_id, 'postgresql_cdc' AS topic, NULL::VARCHAR AS record_key, body, ts_ms AS event_ms
FROM feed_headers
WHERE lower(schema_name) = 'public'
    AND lower(table_name) IN ('customers', 'orders', 'order_items')
    AND regexp_full_match(schema_name || table_name, '[[:ascii:]]*')
