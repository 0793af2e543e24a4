SELECT table_name, line_no, if(table_name = 'orders', 'customer_id', 'order_id') AS column_name,
    parent_id AS missing_id
FROM staged_lines c
ANTI JOIN staged_lines p ON p.table_name = c.parent_table AND p.id = c.parent_id
WHERE parent_id IS NOT NULL
