SELECT table_name, id, 'r' AS op, 0::BIGINT AS lsn, NULL::VARCHAR AS before_json,
    image::VARCHAR AS after_json
FROM (
    SELECT 'customer' AS table_name, c_custkey AS id, to_json(c) AS image
    FROM (
        SELECT * REPLACE (TRY_CAST(c_acctbal::VARCHAR AS DECIMAL(10, 2))::VARCHAR AS c_acctbal)
        FROM customer
    ) c
    UNION ALL
    SELECT 'orders', o_orderkey, to_json(o)
    FROM (
        SELECT * REPLACE (
            TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(10, 2))::VARCHAR AS o_totalprice,
            epoch_us(o_orderdate) AS o_orderdate
        )
        FROM orders
    ) o
)
