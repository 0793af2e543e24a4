WITH spaced AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, lsn) AS pause
    FROM customer_steps
    WHERE lsn IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY id ORDER BY ts_ms, lsn) AS burst
    FROM spaced
)
SELECT id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS change_count,
    max(lsn) AS last_lsn, arg_max(op, lsn) AS last_op
FROM numbered
GROUP BY id, burst
