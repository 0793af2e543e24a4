WITH last_events AS (
    SELECT doc -> '$.after' AS image
    FROM feed_events
    WHERE schema_name = 'public' AND table_name = 'orders'
    QUALIFY op <> 'd' AND row_number() OVER (
        PARTITION BY id ORDER BY op = 'r', lsn DESC, op = 'd', record_id DESC
    ) = 1
)
SELECT if(json_type(image, '$.status') = 'VARCHAR', image ->> '$.status', NULL) AS status,
    count(*) AS order_count,
    coalesce(sum(TRY_CAST(
        regexp_extract(image -> '$.total_amount', '^"(-?[0-9]{1,8}[.][0-9]{2})"$', 1)
        AS DECIMAL(10, 2)
    )), 0) AS revenue
FROM last_events
GROUP BY ALL
