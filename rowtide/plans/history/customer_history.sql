WITH starts AS (
    SELECT s.*
    FROM customer_steps s LEFT JOIN customer_steps p ON p.id = s.id AND p.step = s.step - 1
    WHERE s.op <> 'd'
        AND (coalesce(p.op, 'd') = 'd' OR (p.name, p.email) IS DISTINCT FROM (s.name, s.email))
), endings AS (
    SELECT * FROM starts UNION ALL SELECT * FROM customer_steps WHERE op = 'd'
)
SELECT s.id, row_number() OVER (PARTITION BY s.id ORDER BY s.step) AS version_no, s.name, s.email,
    coalesce(s.lsn, 0) AS from_lsn, coalesce(s.ts_ms, 1740787200000) AS from_ms,
    e.lsn AS to_lsn, e.ts_ms AS to_ms, e.id IS NULL AS is_current
FROM starts s ASOF LEFT JOIN endings e ON s.id = e.id AND s.step < e.step
