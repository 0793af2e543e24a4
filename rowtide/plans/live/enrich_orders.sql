SELECT lsn, o.id, op, customer_id, total_amount, status, c.id IS NOT NULL AS customer_found,
    name AS customer_name, email AS customer_email
FROM order_log o LEFT JOIN shop_customers c ON c.id = o.customer_id
WHERE op <> 'd'
