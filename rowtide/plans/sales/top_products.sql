SELECT order_month,
    (row_number() OVER (PARTITION BY order_month ORDER BY revenue DESC, product_name))::INTEGER
        AS place,
    product_name, units, revenue, order_count
FROM (
    SELECT date_trunc('month', order_date)::DATE AS order_month, product_name,
        sum(quantity)::BIGINT AS units, sum(quantity::DECIMAL(20, 0) * price) AS revenue,
        count(DISTINCT o.id) AS order_count
    FROM current_items i JOIN current_order_rows o ON o.id = i.order_id
    WHERE status = 'COMPLETED' AND order_date IS NOT NULL
        AND product_name IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
