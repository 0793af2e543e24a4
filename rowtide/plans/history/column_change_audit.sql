SELECT * FROM (
    SELECT s.id, s.lsn,
        unnest(['customer_id', 'order_date', 'total_amount', 'status']) AS column_name,
        s.tx_id, s.ts_ms,
        unnest(if(s.has_old,
            [s.old_customer_id::VARCHAR, epoch_us(s.old_order_date)::VARCHAR,
                s.old_total_amount::VARCHAR, s.old_status],
            [p.customer_id::VARCHAR, epoch_us(p.order_date)::VARCHAR,
                p.total_amount::VARCHAR, p.status]
        )) AS old_value,
        unnest([s.customer_id::VARCHAR, epoch_us(s.order_date)::VARCHAR,
            s.total_amount::VARCHAR, s.status]) AS new_value
    FROM order_steps s
    LEFT JOIN order_steps p ON p.id = s.id AND p.step = s.step - 1 AND p.op <> 'd'
    WHERE s.op = 'u' AND (s.has_old OR p.id IS NOT NULL)
)
WHERE old_value IS DISTINCT FROM new_value
