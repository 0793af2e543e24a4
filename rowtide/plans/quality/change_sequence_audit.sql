WITH steps AS (
    SELECT 'customers' AS table_name, id, step, lsn, op FROM customer_steps
    UNION ALL SELECT 'orders', id, step, lsn, op FROM order_steps
    UNION ALL SELECT 'order_items', id, step, lsn, op FROM item_steps
)
SELECT s.table_name, s.id, s.lsn,
    CASE WHEN s.op NOT IN ('c', 'u', 'd') THEN 'unknown_op'
        WHEN p.op <> 'd' THEN if(s.op = 'c', 'create_on_present', NULL)
        WHEN s.op = 'u' THEN 'update_on_absent'
        WHEN s.op = 'd' THEN 'delete_on_absent' END AS problem,
    p.lsn AS previous_lsn
FROM steps s
LEFT JOIN steps p ON p.table_name = s.table_name AND p.id = s.id AND p.step = s.step - 1
WHERE s.lsn IS NOT NULL AND problem IS NOT NULL
