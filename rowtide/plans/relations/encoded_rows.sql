-- Every snapshot row and log row, copies included, with its images and its whole event as JSON.
WITH rendered AS (
    SELECT 'customers' AS table_name, id, lsn, op, tx_id, ts_ms, capture_ms, has_old,
        to_json({id: id, name: name, email: email,
            created_at: epoch_us(created_at), updated_at: epoch_us(updated_at)}) AS new_row,
        to_json({id: id, name: old_name, email: old_email,
            created_at: epoch_us(old_created_at), updated_at: epoch_us(old_updated_at)}) AS old_row,
        to_json({id: id, name: NULL, email: NULL, created_at: NULL, updated_at: NULL}) AS key_only
    FROM (SELECT * FROM customer_log UNION ALL BY NAME SELECT * FROM shop_customers)
    UNION ALL
    SELECT 'orders', id, lsn, op, tx_id, ts_ms, capture_ms, has_old,
        to_json({id: id, customer_id: customer_id, order_date: epoch_us(order_date),
            total_amount: total_amount::VARCHAR, status: status}),
        to_json({id: id, customer_id: old_customer_id, order_date: epoch_us(old_order_date),
            total_amount: old_total_amount::VARCHAR, status: old_status}),
        to_json({id: id, customer_id: NULL, order_date: NULL, total_amount: NULL, status: NULL})
    FROM (SELECT * FROM order_log UNION ALL BY NAME SELECT * FROM shop_orders)
    UNION ALL
    SELECT 'order_items', id, lsn, op, tx_id, ts_ms, capture_ms, has_old,
        to_json({id: id, order_id: order_id, product_name: product_name,
            quantity: quantity, price: price::VARCHAR}),
        to_json({id: id, order_id: old_order_id, product_name: old_product_name,
            quantity: old_quantity, price: old_price::VARCHAR}),
        to_json({id: id, order_id: NULL, product_name: NULL, quantity: NULL, price: NULL})
    FROM (SELECT * FROM order_item_log UNION ALL BY NAME SELECT * FROM shop_order_items)
), imaged AS (
    SELECT * REPLACE (
            coalesce(lsn, 0) AS lsn,
            coalesce(op, 'r') AS op,
            coalesce(ts_ms, 1740787200000) AS ts_ms,
            coalesce(capture_ms, 1740787200000) AS capture_ms
        ),
        lsn IS NULL AS is_snapshot,
        CASE WHEN has_old THEN old_row WHEN op = 'd' THEN key_only END AS before_image,
        if(op = 'd', NULL, new_row) AS after_image
    FROM rendered
)
SELECT table_name, id, lsn, op, is_snapshot,
    before_image::VARCHAR AS before_json, after_image::VARCHAR AS after_json,
    to_json({
        'before': before_image,
        'after': after_image,
        'source': {'db': 'postgres', 'schema': 'public', 'table': table_name, 'lsn': lsn,
            'txId': tx_id, 'ts_ms': ts_ms, 'snapshot': is_snapshot::VARCHAR},
        'op': op,
        'ts_ms': capture_ms,
        'transaction': NULL
    })::VARCHAR AS body
FROM imaged
