-- The keys of all staged lines.
SELECT 'customers' AS table_name, line_no, id, email, NULL AS parent_table, NULL AS parent_id
FROM staged_customers
UNION ALL SELECT 'orders', line_no, id, NULL, 'customers', customer_id FROM staged_orders
UNION ALL SELECT 'order_items', line_no, id, NULL, 'orders', order_id FROM staged_order_items
