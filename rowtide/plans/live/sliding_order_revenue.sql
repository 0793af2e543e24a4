SELECT window_start_ms, count(*) AS order_count, coalesce(sum(total_amount), 0) AS revenue,
    max(total_amount) AS largest_order
FROM (
    SELECT (floor(ts_ms / 900000)::BIGINT - unnest([0, 1, 2, 3])) * 900000 AS window_start_ms,
        total_amount
    FROM order_steps
    WHERE op = 'c'
)
GROUP BY window_start_ms
