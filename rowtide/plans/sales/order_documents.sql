SELECT o.id, customer_id, order_date, total_amount, status,
    coalesce(list(
        {id: i.id, product_name: product_name, quantity: quantity, price: price} ORDER BY i.id
    ) FILTER (i.id IS NOT NULL), []) AS order_items
FROM current_order_rows o LEFT JOIN current_items i ON i.order_id = o.id
GROUP BY o.id, customer_id, order_date, total_amount, status
