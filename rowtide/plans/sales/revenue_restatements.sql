WITH reported AS (
    SELECT order_date::DATE AS order_day, count(*) AS n, sum(total_amount) AS total
    FROM (
        SELECT * FROM order_steps WHERE lsn IS NULL OR capture_ms < 1741996800000
        QUALIFY step = max(step) OVER (PARTITION BY id) AND op <> 'd'
    )
    GROUP BY ALL
), present AS (
    SELECT order_date::DATE AS order_day, count(*) AS n, sum(total_amount) AS total
    FROM current_order_rows
    GROUP BY ALL
)
SELECT order_day, coalesce(r.n, 0) AS reported_orders, coalesce(p.n, 0) AS current_orders,
    coalesce(r.total, 0) AS reported_revenue, coalesce(p.total, 0) AS current_revenue
FROM reported r FULL JOIN present p USING (order_day)
WHERE order_day < DATE '2025-03-15'
    AND (reported_orders <> current_orders OR reported_revenue <> current_revenue)
