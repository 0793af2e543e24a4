SELECT lsn, op, id, name, email, created_at,
    if(op = 'u', TIMESTAMP '2025-04-01', updated_at) AS updated_at
FROM customer_log
