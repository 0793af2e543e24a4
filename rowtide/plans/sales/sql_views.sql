SELECT c.id, c.name, count(o.id) AS order_count, coalesce(sum(total_amount), 0) AS revenue,
    max(order_date) AS last_order_date, coalesce(sum(o.units), 0)::BIGINT AS units,
    (SELECT count(DISTINCT lsn) FROM customer_log WHERE id = c.id) AS change_count
FROM current_customers c
LEFT JOIN (
    SELECT *, (SELECT sum(quantity) FROM current_items WHERE order_id = r.id) AS units
    FROM current_order_rows r
) o ON o.customer_id = c.id
GROUP BY c.id, c.name
