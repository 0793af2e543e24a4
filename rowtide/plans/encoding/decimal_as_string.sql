SELECT 'orders' AS table_name, id, 'total_amount' AS column_name,
    total_amount::VARCHAR AS carried, total_amount AS restored
FROM shop_orders
UNION ALL SELECT 'order_items', id, 'price', price::VARCHAR, price FROM shop_order_items
