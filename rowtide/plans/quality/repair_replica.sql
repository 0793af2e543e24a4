SELECT id,
    CASE WHEN count(r.id) = 0 THEN 'insert' WHEN count(s.id) = 0 THEN 'delete'
        ELSE 'replace' END AS remedy,
    s.customer_id, s.order_date, s.total_amount, s.status, count(r.id) AS removed_rows
FROM current_order_rows s FULL JOIN replica_orders r USING (id)
GROUP BY id, s.customer_id, s.order_date, s.total_amount, s.status
HAVING count(r.id) <> 1 OR count(s.id) = 0 OR bool_or(
    (s.customer_id, s.order_date, s.total_amount, s.status)
    IS DISTINCT FROM (r.customer_id, r.order_date, r.total_amount, r.status)
)
