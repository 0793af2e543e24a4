SELECT topic, shard, count(*) AS record_count,
    min(shard_offset) AS first_offset, max(shard_offset) AS last_offset,
    count(*) FILTER (distance > 1) AS gap_count,
    coalesce(max(distance - 1) FILTER (distance > 1), 0) AS largest_gap,
    count(*) - count(body) AS null_bodies,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    count(*) FILTER (landed_at >= TIMESTAMP '2025-03-22') AS backlog
FROM (
    SELECT *, shard_offset - lag(shard_offset) OVER (
        PARTITION BY topic, shard ORDER BY shard_offset
    ) AS distance
    FROM change_feed
)
GROUP BY topic, shard
