-- Rebuilds the whole table for every day.
SELECT state_day, status, count(*) AS order_count, coalesce(sum(total_amount), 0) AS amount
FROM (
    SELECT *
    FROM (SELECT DISTINCT epoch_ms(ts_ms)::DATE AS state_day FROM order_log)
    JOIN order_steps ON lsn IS NULL OR epoch_ms(ts_ms)::DATE <= state_day
    QUALIFY step = max(step) OVER (PARTITION BY state_day, id) AND op <> 'd'
)
GROUP BY ALL
