SELECT table_name, field_name, json_kind, count(*) AS record_count, min(lsn) AS first_lsn,
    CASE WHEN carried_as IS NULL THEN 'added'
        WHEN json_kind = 'string' AND carried_as IN ('text', 'decimal') THEN 'ok'
        WHEN json_kind = 'number' AND carried_as IN ('int', 'bigint') THEN 'ok'
        WHEN json_kind = 'null' AND NOT required THEN 'ok'
        ELSE 'conflict' END AS verdict
FROM feed_events
JOIN feed_fields USING (record_id)
LEFT JOIN declared_fields USING (table_name, field_name)
WHERE side = 'after' AND op <> 'd'
    AND schema_name = 'public' AND table_name IN ('customers', 'orders', 'order_items')
GROUP BY ALL
