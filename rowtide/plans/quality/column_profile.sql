WITH cells AS (
    SELECT 'customers' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (last_lsn))::VARCHAR FROM current_customers)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders', *
    FROM (SELECT COLUMNS(* EXCLUDE (last_lsn))::VARCHAR FROM current_order_rows)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM current_items)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY table_name, field_name, cell) AS frequency FROM cells
)
SELECT table_name, field_name AS column_name, count(frequency) AS row_count,
    count(frequency) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
    coalesce(max(frequency), 0) AS top_count,
    (max(length(cell)) FILTER (carried_as = 'text'))::INTEGER AS max_length
FROM declared_fields LEFT JOIN counted USING (table_name, field_name)
GROUP BY table_name, field_name
