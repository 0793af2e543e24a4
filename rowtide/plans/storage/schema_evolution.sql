SELECT record_id, id, lsn, op,
    (max(text_value) FILTER (field_name = 'total_amount' AND if(
        ts_ms < 1741737600000,
        regexp_full_match(text_value, '-?[0-9]{1,8}[.][0-9]{2}'),
        regexp_full_match(text_value, '-?[0-9]{1,10}[.][0-9]{2}')
    )))::DECIMAL(12, 2) AS total_amount,
    max(text_value) FILTER (field_name = 'status') AS status,
    max(text_value) FILTER (field_name = 'coupon_code' AND ts_ms >= 1741737600000) AS coupon_code
FROM feed_events JOIN feed_fields USING (record_id)
WHERE side = 'after' AND op <> 'd' AND schema_name = 'public' AND table_name = 'orders'
GROUP BY record_id, id, lsn, op
