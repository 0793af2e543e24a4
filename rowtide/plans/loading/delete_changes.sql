WITH stale AS (
    SELECT * FROM shop_orders WHERE status = 'CANCELLED' AND order_date < TIMESTAMP '2025-02-01'
)
SELECT 'orders' AS table_name, id, 'd' AS op, customer_id AS old_customer_id,
    order_date AS old_order_date, total_amount AS old_total_amount, status AS old_status
FROM stale
UNION ALL BY NAME
SELECT 'order_items' AS table_name, id, 'd' AS op, order_id AS old_order_id,
    product_name AS old_product_name, quantity AS old_quantity, price AS old_price
FROM shop_order_items
WHERE order_id IN (SELECT id FROM stale)
