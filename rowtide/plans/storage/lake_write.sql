-- Copies that disagree would each give a row here, while the lake keeps any one of them.
SELECT DISTINCT table_name, id, lsn, op, ts_ms,
    CASE WHEN op = 'd' THEN NULL
        WHEN table_name = 'orders' THEN doc ->> '$.after.total_amount'
        WHEN table_name = 'order_items' THEN doc ->> '$.after.price'
    END::DECIMAL(10, 2) AS amount,
    CASE WHEN op = 'd' THEN NULL
        WHEN table_name = 'customers' THEN doc ->> '$.after.name'
        WHEN table_name = 'orders' THEN doc ->> '$.after.status'
        ELSE doc ->> '$.after.product_name'
    END AS label
FROM feed_screened
WHERE reason IS NULL
