SELECT id, step AS version_no, op, coalesce(lsn, 0) AS lsn, coalesce(ts_ms, 1740787200000) AS ts_ms,
    order_id, product_name, quantity, price, step = max(step) OVER (PARTITION BY id) AS is_latest
FROM item_steps
