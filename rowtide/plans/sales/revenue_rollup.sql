WITH dated AS (
    SELECT *, date_trunc('month', order_date)::DATE AS order_month, order_date::DATE AS order_day
    FROM current_order_rows
), grains AS (
    SELECT 'status' AS grain, order_month, order_day, status, customer_id, total_amount FROM dated
    UNION ALL SELECT 'day', order_month, order_day, NULL, customer_id, total_amount FROM dated
    UNION ALL SELECT 'month', order_month, NULL, NULL, customer_id, total_amount FROM dated
    UNION ALL SELECT 'total', NULL, NULL, NULL, customer_id, total_amount FROM dated
)
SELECT grain, order_month, order_day, status, count(*) AS order_count,
    count(DISTINCT customer_id) AS customer_count, coalesce(sum(total_amount), 0) AS revenue
FROM grains
GROUP BY ALL
