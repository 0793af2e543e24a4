SELECT DISTINCT lsn, id, op, ts_ms, customer_id, order_date, total_amount, status
FROM order_log l
WHERE ts_ms > 1741996800000
    OR lsn = (SELECT max(lsn) FROM order_log WHERE id = l.id AND ts_ms <= 1741996800000)
