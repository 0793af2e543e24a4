SELECT o.id AS order_id, o.lsn AS order_lsn, i.id AS item_id, i.lsn AS item_lsn, customer_id,
    product_name, (quantity::DECIMAL(20, 0) * price)::DECIMAL(21, 2) AS line_amount,
    i.ts_ms - o.ts_ms AS delay_ms
FROM order_steps o JOIN item_steps i ON i.order_id = o.id
WHERE o.op = 'c' AND i.op = 'c' AND abs(i.ts_ms - o.ts_ms) <= 3600000
