SELECT id, 'u' AS op, trim(c.name, ' ') AS name, email, created_at,
    TIMESTAMP '2025-04-01' AS updated_at,
    c.name AS old_name, email AS old_email, created_at AS old_created_at,
    c.updated_at AS old_updated_at
FROM shop_customers c
WHERE created_at < TIMESTAMP '2025-02-01'
