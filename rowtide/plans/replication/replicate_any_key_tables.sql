WITH steps AS (
    SELECT 'customer' AS table_name, [c_custkey::VARCHAR] AS key_values, c_name AS label,
        NULL::BIGINT AS lsn, false AS gone
    FROM customer
    UNION ALL SELECT 'contacts', [email], name, NULL, false FROM shop_customers
    UNION ALL SELECT 'contacts', [email], name, request_id, verb = 'delete' FROM customer_requests
    UNION ALL SELECT 'activity', [user_id::VARCHAR, event_type], props, event_id, false FROM events
)
SELECT table_name, key_values, label, lsn AS last_lsn,
    count(DISTINCT lsn) OVER (PARTITION BY table_name, key_values) AS change_count
FROM steps
WHERE list_count(key_values) = len(key_values)
QUALIFY NOT gone AND 1 = row_number() OVER (
    PARTITION BY table_name, key_values ORDER BY lsn DESC NULLS LAST, label DESC NULLS LAST
)
