SELECT tx_id,
    count(*) FILTER (table_name = 'customers') AS customer_changes,
    count(*) FILTER (table_name = 'orders') AS order_changes,
    count(*) FILTER (table_name = 'order_items') AS item_changes,
    count(*) FILTER (op = 'd') AS delete_count,
    min(lsn) AS first_lsn, max(lsn) AS last_lsn, max(ts_ms) AS commit_ms,
    max(capture_ms) - min(capture_ms) AS partial_ms
FROM (SELECT DISTINCT * FROM all_logs)
GROUP BY tx_id
