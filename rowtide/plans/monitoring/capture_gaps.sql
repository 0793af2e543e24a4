WITH gaps AS (
    SELECT capture_ms AS gap_start_ms, lead(capture_ms) OVER (ORDER BY capture_ms) AS gap_end_ms
    FROM all_logs
    QUALIFY gap_end_ms - gap_start_ms > 1800000
)
SELECT gap_start_ms, gap_end_ms, count(lsn) AS waiting_changes,
    if(waiting_changes = 0, 'source_quiet', 'capture_stalled') AS cause
FROM gaps
LEFT JOIN (SELECT DISTINCT * FROM all_logs)
    ON ts_ms > gap_start_ms + 60000 AND ts_ms < gap_end_ms - 60000
GROUP BY gap_start_ms, gap_end_ms
