WITH touched AS (
    SELECT id, tx_id, min(step) AS step
    FROM order_steps
    WHERE tx_id = (
        SELECT tx_id FROM order_log GROUP BY tx_id ORDER BY count(DISTINCT id) DESC, tx_id LIMIT 1
    )
    GROUP BY id, tx_id
)
SELECT t.id, t.tx_id,
    CASE WHEN EXISTS (
            SELECT 1 FROM order_steps l WHERE l.id = t.id AND l.step > t.step AND l.tx_id <> t.tx_id
        ) THEN 'conflict'
        WHEN p.id IS NULL THEN 'remove' ELSE 'restore' END AS remedy,
    p.customer_id, p.order_date, p.total_amount, p.status
FROM touched t LEFT JOIN order_steps p ON p.id = t.id AND p.step = t.step - 1 AND p.op <> 'd'
