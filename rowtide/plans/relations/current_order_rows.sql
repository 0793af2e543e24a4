SELECT id, customer_id, order_date, total_amount, status, lsn AS last_lsn
FROM order_steps
QUALIFY step = max(step) OVER (PARTITION BY id) AND op <> 'd'
