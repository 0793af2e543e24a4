SELECT status, count(*) AS order_count, coalesce(sum(total_amount), 0) AS revenue
FROM current_order_rows
GROUP BY status
