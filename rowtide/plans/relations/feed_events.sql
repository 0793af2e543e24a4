-- The records that say fully which change they are.
SELECT *
FROM feed_headers
WHERE op IN ('r', 'c', 'u', 'd')
    AND schema_name IS NOT NULL AND table_name IS NOT NULL
    AND lsn IS NOT NULL AND ts_ms IS NOT NULL AND id IS NOT NULL
