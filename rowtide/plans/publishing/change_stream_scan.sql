SELECT record_id, doc IS NOT NULL AS parsed, schema_name, table_name, op, lsn, tx_id, ts_ms,
    capture_ms
FROM feed_headers
