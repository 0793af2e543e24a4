-- Each staged line and column that breaks a limit.
WITH texts AS (
    SELECT 'customers' AS table_name, line_no, 'name' AS column_name, name AS text, 100 AS longest
    FROM staged_customers
    UNION ALL SELECT 'customers', line_no, 'email', email, 100 FROM staged_customers
    UNION ALL SELECT 'orders', line_no, 'status', status, 20 FROM staged_orders
    UNION ALL
    SELECT 'order_items', line_no, 'product_name', product_name, 100 FROM staged_order_items
), numbers AS (
    SELECT 'orders' AS table_name, line_no, 'total_amount' AS column_name,
        total_amount IS NULL AS missing, total_amount IN (SELECT text FROM staged_amounts) AS fits
    FROM staged_orders
    UNION ALL
    SELECT 'order_items', line_no, 'price', price IS NULL, price IN (SELECT text FROM staged_amounts)
    FROM staged_order_items
    UNION ALL
    SELECT 'order_items', line_no, 'quantity', quantity IS NULL,
        quantity BETWEEN -2147483648 AND 2147483647
    FROM staged_order_items
)
SELECT table_name, line_no, column_name, if(text IS NULL, 'not_null', 'length') AS violation
FROM texts
WHERE text IS NULL OR length(text) > longest
UNION ALL
SELECT table_name, line_no, column_name, if(missing, 'not_null', 'number')
FROM numbers
WHERE missing OR NOT fits
