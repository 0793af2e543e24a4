SELECT DISTINCT id, lsn, customer_id, total_amount, ts_ms + 86400000 AS deadline_ms
FROM order_log c
WHERE op = 'c' AND status = 'PENDING'
    AND ts_ms + 86400000 < (SELECT max(ts_ms) FROM order_log)
    AND NOT EXISTS (
        SELECT 1 FROM order_log m
        WHERE m.id = c.id AND m.lsn > c.lsn AND m.ts_ms <= c.ts_ms + 86400000
            AND (m.op = 'd' OR m.status IS DISTINCT FROM 'PENDING')
    )
