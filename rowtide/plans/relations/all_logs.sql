-- The header columns of the three logs, copies included.
SELECT 'customers' AS table_name, lsn, id, op, tx_id, ts_ms, capture_ms FROM customer_log
UNION ALL SELECT 'orders', lsn, id, op, tx_id, ts_ms, capture_ms FROM order_log
UNION ALL SELECT 'order_items', lsn, id, op, tx_id, ts_ms, capture_ms FROM order_item_log
