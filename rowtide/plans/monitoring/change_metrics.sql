SELECT floor(ts_ms / 3600000)::BIGINT * 3600000 AS window_start_ms, schema_name, table_name, op,
    count(*) AS event_count,
    avg(capture_ms - ts_ms) AS mean_lag_ms, max(capture_ms - ts_ms) AS max_lag_ms
FROM feed_events
GROUP BY ALL
