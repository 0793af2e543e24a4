SELECT (row_number() OVER (ORDER BY revenue DESC, customer_id))::INTEGER AS place, *
FROM (
    SELECT customer_id, count(*) AS order_count, coalesce(sum(total_amount), 0) AS revenue
    FROM current_order_rows
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
QUALIFY place <= 100
