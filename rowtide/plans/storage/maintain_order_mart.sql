SELECT o.id, customer_id, order_date, total_amount, status,
    c.name AS customer_name, c.email AS customer_email, count(i.id) AS item_count,
    coalesce(sum(quantity::DECIMAL(20, 0) * price), 0) AS item_total
FROM current_order_rows o
LEFT JOIN current_customers c ON c.id = o.customer_id
LEFT JOIN current_items i ON i.order_id = o.id
GROUP BY ALL
