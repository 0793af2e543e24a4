SELECT record_id, topic, shard, ts_ms AS event_ms,
    max(ts_ms) OVER (PARTITION BY topic, shard ORDER BY shard_offset, record_id) AS watermark_ms,
    watermark_ms - event_ms AS late_ms
FROM feed_headers
QUALIFY event_ms < watermark_ms
