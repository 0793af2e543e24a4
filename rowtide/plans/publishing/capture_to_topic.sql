SELECT DISTINCT table_name, id, lsn, op, 'postgresql_cdc' AS topic, NULL::VARCHAR AS record_key, body
FROM encoded_rows
