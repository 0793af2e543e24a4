-- Rebuilds every version in full and compares neighbours.
WITH dated AS (
    SELECT *, epoch_ms(capture_ms)::DATE AS capture_day FROM order_steps
), versions AS (
    SELECT capture_day, (row_number() OVER (ORDER BY capture_day NULLS FIRST) - 1)::INTEGER AS n
    FROM (SELECT capture_day FROM dated UNION SELECT NULL)
), states AS (
    SELECT n, id, total_amount, (customer_id, order_date, total_amount, status) AS image
    FROM versions v JOIN dated d ON d.capture_day IS NULL OR d.capture_day <= v.capture_day
    QUALIFY step = max(step) OVER (PARTITION BY n, id) AND op <> 'd'
), compared AS (
    SELECT coalesce(s.n, p.n + 1) AS n, s.id, p.id AS previous_id, s.total_amount,
        s.image IS DISTINCT FROM p.image AS differs
    FROM states s FULL JOIN states p ON p.n = s.n - 1 AND p.id = s.id
)
SELECT n AS version_no, capture_day,
    count(id) FILTER (previous_id IS NULL) AS added_rows,
    count(id) FILTER (previous_id IS NOT NULL AND differs) AS changed_rows,
    count(previous_id) FILTER (id IS NULL) AS removed_rows,
    count(id) AS row_count, coalesce(sum(total_amount), 0) AS revenue,
    n > max(n) OVER () - 7 AS retained
FROM versions LEFT JOIN compared USING (n)
GROUP BY n, capture_day
