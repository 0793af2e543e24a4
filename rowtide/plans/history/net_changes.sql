WITH earlier AS (
    SELECT * FROM order_steps WHERE lsn IS NULL OR ts_ms <= 1741392000000
    QUALIFY step = max(step) OVER (PARTITION BY id) AND op <> 'd'
), later AS (
    SELECT * FROM order_steps WHERE lsn IS NULL OR ts_ms <= 1742601600000
    QUALIFY step = max(step) OVER (PARTITION BY id) AND op <> 'd'
)
SELECT id, CASE WHEN e.id IS NULL THEN 'c' WHEN l.id IS NULL THEN 'd' ELSE 'u' END AS op,
    l.customer_id, l.order_date, l.total_amount, l.status,
    e.customer_id AS old_customer_id, e.order_date AS old_order_date,
    e.total_amount AS old_total_amount, e.status AS old_status
FROM earlier e FULL JOIN later l USING (id)
WHERE (e.id, e.customer_id, e.order_date, e.total_amount, e.status)
    IS DISTINCT FROM (l.id, l.customer_id, l.order_date, l.total_amount, l.status)
