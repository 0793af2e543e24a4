WITH RECURSIVE moves AS (
    SELECT *, (
        SELECT min(lsn) FROM customer_log WHERE id = k.new_id AND op = 'd' AND lsn > k.lsn
    ) AS next_delete
    FROM customer_key_changes k
), walks AS (
    SELECT lsn, old_id, new_id, new_id AS final_id, 1::BIGINT AS hops, next_delete FROM moves
    UNION ALL
    SELECT w.lsn, w.old_id, w.new_id, m.new_id, w.hops + 1, m.next_delete
    FROM walks w JOIN moves m ON m.lsn = w.next_delete
)
SELECT * EXCLUDE (next_delete), next_delete IS NOT NULL AS deleted
FROM walks
QUALIFY hops = max(hops) OVER (PARTITION BY lsn)
