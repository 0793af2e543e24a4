SELECT s.lsn, s.id, s.op, p.id IS NOT NULL AS had_row,
    p.customer_id AS old_customer_id, p.order_date AS old_order_date,
    p.total_amount AS old_total_amount, p.status AS old_status,
    CASE WHEN s.has_old THEN had_row AND (p.customer_id, p.order_date, p.total_amount, p.status)
        IS NOT DISTINCT FROM (s.old_customer_id, s.old_order_date, s.old_total_amount, s.old_status)
    END AS agrees
FROM order_steps s LEFT JOIN order_steps p ON p.id = s.id AND p.step = s.step - 1 AND p.op <> 'd'
WHERE s.lsn IS NOT NULL
