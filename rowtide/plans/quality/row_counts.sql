SELECT table_name, snapshot_rows, count(lsn) AS log_rows,
    count(DISTINCT (lsn, id)) FILTER (lsn IS NOT NULL) AS change_count, current_rows
FROM (VALUES
    ('customers', (SELECT count(*) FROM shop_customers), (SELECT count(*) FROM current_customers)),
    ('orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM current_order_rows)),
    ('order_items', (SELECT count(*) FROM shop_order_items), (SELECT count(*) FROM current_items))
) AS t (table_name, snapshot_rows, current_rows)
LEFT JOIN all_logs USING (table_name)
GROUP BY ALL
