WITH images AS (
    SELECT record_id, side,
        max(integer_value) FILTER (field_name = 'customer_id') AS customer_id,
        make_timestamp(max(integer_value) FILTER (field_name = 'order_date')) AS order_date,
        (max(text_value) FILTER (
            field_name = 'total_amount' AND regexp_full_match(text_value, '-?[0-9]{1,8}[.][0-9]{2}')
        ))::DECIMAL(10, 2) AS total_amount,
        max(text_value) FILTER (field_name = 'status') AS status
    FROM feed_fields
    GROUP BY record_id, side
)
SELECT e.record_id, id, op, lsn, ts_ms, a.customer_id, a.order_date, a.total_amount, a.status,
    b.customer_id AS old_customer_id, b.order_date AS old_order_date,
    b.total_amount AS old_total_amount, b.status AS old_status
FROM feed_events e
LEFT JOIN images a ON a.record_id = e.record_id AND a.side = 'after'
LEFT JOIN images b ON b.record_id = e.record_id AND b.side = 'before'
WHERE schema_name = 'public' AND table_name = 'orders'
