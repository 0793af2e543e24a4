WITH checks (table_name, names) AS (VALUES
    ('customers', ['not_null', 'length', 'unique']),
    ('orders', ['not_null', 'length', 'unique', 'number', 'foreign_key', 'total']),
    ('order_items', ['not_null', 'length', 'unique', 'number', 'foreign_key'])
), item_sums AS (
    SELECT order_id, sum(quantity::DECIMAL(20, 0) * amount) AS summed
    FROM staged_order_items JOIN staged_amounts ON text = price
    WHERE quantity BETWEEN -2147483648 AND 2147483647
    GROUP BY order_id
), failures AS (
    SELECT table_name, line_no, violation AS check_name FROM staged_violations
    UNION
    SELECT table_name, line_no, 'unique' FROM staged_lines
    QUALIFY count(id) OVER (PARTITION BY table_name, id) > 1
        OR count(email) OVER (PARTITION BY email) > 1
    UNION
    SELECT table_name, line_no, 'foreign_key'
    FROM staged_lines c
    ANTI JOIN staged_lines p ON p.table_name = c.parent_table AND p.id = c.parent_id
    WHERE parent_id IS NOT NULL
    UNION
    SELECT 'orders', line_no, 'total'
    FROM staged_orders JOIN staged_amounts ON text = total_amount JOIN item_sums ON order_id = id
    WHERE amount <> summed
)
SELECT table_name, check_name,
    (SELECT count(*) FROM staged_lines l WHERE l.table_name = c.table_name) AS checked,
    count(line_no) AS failed
FROM (SELECT table_name, unnest(names) AS check_name FROM checks) c
LEFT JOIN failures USING (table_name, check_name)
GROUP BY table_name, check_name
