WITH routed AS (
    SELECT * FROM feed_headers
    WHERE schema_name = 'public' AND table_name IN ('customers', 'orders', 'order_items')
)
SELECT 'archive' AS sink, record_id, body FROM change_feed
UNION ALL SELECT table_name, record_id, body FROM routed
UNION ALL SELECT 'deletes', record_id, body FROM routed WHERE op = 'd'
