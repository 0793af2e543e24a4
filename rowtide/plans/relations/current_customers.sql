SELECT id, name, email, created_at, updated_at, lsn AS last_lsn
FROM customer_steps
QUALIFY step = max(step) OVER (PARTITION BY id) AND op <> 'd'
