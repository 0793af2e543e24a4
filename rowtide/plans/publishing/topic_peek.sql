SELECT record_id, topic, shard, shard_offset, body
FROM change_feed
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY shard, shard_offset, record_id) = 1
