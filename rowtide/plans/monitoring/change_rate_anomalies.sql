WITH changes AS (
    SELECT DISTINCT table_name, lsn, id, floor(ts_ms / 3600000)::BIGINT AS hour_no FROM all_logs
), hours AS (
    SELECT table_name, unnest(range(24)) AS hour_of_day, unnest(range(24)) + day_no * 24 AS hour_no
    FROM (SELECT DISTINCT table_name, floor(hour_no / 24)::BIGINT AS day_no FROM changes)
), judged AS (
    SELECT table_name, hour_no * 3600000 AS hour_start_ms, count(lsn) AS change_count,
        if(count(*) OVER past_week = 7, median(count(lsn)) OVER past_week, NULL)::BIGINT AS baseline
    FROM hours LEFT JOIN changes USING (table_name, hour_no)
    GROUP BY table_name, hour_no, hour_of_day
    WINDOW past_week AS (
        PARTITION BY table_name, hour_of_day ORDER BY hour_no
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, CASE WHEN baseline IS NULL THEN 'unknown'
    WHEN change_count > 3 * baseline + 10 THEN 'spike'
    WHEN baseline > 3 * change_count + 10 THEN 'drop'
    ELSE 'normal' END AS verdict
FROM judged
