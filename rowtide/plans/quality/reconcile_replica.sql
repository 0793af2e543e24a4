WITH compared AS (
    SELECT id, count(s.id) > 0 AS in_source, count(r.id) AS replica_rows, concat_ws(',',
        if(bool_or(s.customer_id IS DISTINCT FROM r.customer_id), 'customer_id', NULL),
        if(bool_or(s.order_date IS DISTINCT FROM r.order_date), 'order_date', NULL),
        if(bool_or(s.total_amount IS DISTINCT FROM r.total_amount), 'total_amount', NULL),
        if(bool_or(s.status IS DISTINCT FROM r.status), 'status', NULL)
    ) AS names
    FROM shop_orders s FULL JOIN replica_orders r USING (id)
    GROUP BY id
)
SELECT id,
    CASE WHEN replica_rows = 0 THEN 'missing' WHEN NOT in_source THEN 'extra'
        WHEN replica_rows > 1 THEN 'doubled' WHEN names <> '' THEN 'different' END AS problem,
    replica_rows, if(in_source AND replica_rows > 0, names, NULL) AS differing
FROM compared
WHERE problem IS NOT NULL
