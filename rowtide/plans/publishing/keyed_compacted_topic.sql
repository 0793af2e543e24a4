SELECT row_key AS record_key, record_id, lsn, op, if(op = 'd', NULL, body) AS body
FROM (SELECT *, schema_name || '.' || table_name || ':' || id AS row_key FROM feed_events)
QUALIFY row_number() OVER (
    PARTITION BY row_key ORDER BY op = 'r', lsn DESC, op = 'd', record_id DESC
) = 1
