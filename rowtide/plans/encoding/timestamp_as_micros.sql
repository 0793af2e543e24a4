SELECT table_name, id, column_name, epoch_us(restored) AS carried, restored
FROM (
    SELECT 'orders' AS table_name, id, 'order_date' AS column_name, order_date AS restored
    FROM shop_orders
    UNION ALL SELECT 'customers', id, 'created_at', created_at FROM shop_customers
    UNION ALL SELECT 'customers', id, 'updated_at', updated_at FROM shop_customers
)
