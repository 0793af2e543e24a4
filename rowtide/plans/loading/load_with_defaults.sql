SELECT 'customers' AS table_name, *, TIMESTAMP '2025-04-01' AS updated_at FROM staged_customers
UNION ALL BY NAME
SELECT 'orders' AS table_name, line_no, id, customer_id, TIMESTAMP '2025-04-01' AS order_date,
    amount AS total_amount, status
FROM staged_orders o LEFT JOIN staged_amounts ON text = o.total_amount
