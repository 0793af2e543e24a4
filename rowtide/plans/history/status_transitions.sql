WITH neighbours AS (
    SELECT *, coalesce(lag(op) OVER steps, 'd') AS previous_op,
        lag(status) OVER steps AS previous_status
    FROM order_steps
    WINDOW steps AS (PARTITION BY id ORDER BY step)
), run_starts AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY id ORDER BY step) AS duration
    FROM neighbours
    WHERE op <> 'd' AND (previous_op = 'd' OR previous_status IS DISTINCT FROM status)
)
SELECT previous_status AS from_status, status AS to_status, count(*) AS transition_count,
    count(duration) AS timed_count, avg(duration) AS mean_ms, max(duration) AS max_ms
FROM run_starts
WHERE previous_op <> 'd'
GROUP BY ALL
