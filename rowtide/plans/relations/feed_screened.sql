-- Each record with the first reason why it cannot be applied, or null.
WITH misfits AS (
    SELECT h.record_id
    FROM feed_headers h
    JOIN declared_fields d USING (table_name)
    LEFT JOIN feed_fields f
        ON f.record_id = h.record_id AND f.side = 'after' AND f.field_name = d.field_name
    WHERE NOT coalesce(CASE
        WHEN coalesce(json_kind, 'null') = 'null' THEN NOT required
        WHEN carried_as = 'bigint' THEN integer_value IS NOT NULL
        WHEN carried_as = 'int' THEN TRY_CAST(integer_value AS INTEGER) IS NOT NULL
        WHEN carried_as = 'decimal' THEN regexp_full_match(text_value, '-?[0-9]{1,8}[.][0-9]{2}')
        ELSE text_value IS NOT NULL
    END, false)
)
SELECT *, CASE
    WHEN doc IS NULL THEN 'malformed'
    WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
    WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
    WHEN schema_name IS NULL OR table_name IS NULL OR lsn IS NULL OR ts_ms IS NULL THEN 'bad_source'
    WHEN schema_name <> 'public' OR table_name NOT IN ('customers', 'orders', 'order_items')
        THEN 'unknown_table'
    WHEN id IS NULL THEN 'bad_key'
    WHEN op <> 'd' AND record_id IN (SELECT record_id FROM misfits) THEN 'bad_value'
END AS reason
FROM feed_headers
