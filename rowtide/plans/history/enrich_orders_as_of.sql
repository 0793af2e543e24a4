WITH matched AS (
    SELECT o.*, if(c.op <> 'd', c, NULL) AS found
    FROM (SELECT DISTINCT lsn, id, customer_id, total_amount FROM order_log WHERE op <> 'd') o
    ASOF LEFT JOIN (SELECT *, coalesce(lsn, -9223372036854775807) AS since FROM customer_steps) c
        ON o.customer_id = c.id AND o.lsn >= c.since
)
SELECT * EXCLUDE (found), found IS NOT NULL AS customer_found,
    found.name AS customer_name, found.email AS customer_email, found.lsn AS customer_lsn
FROM matched
