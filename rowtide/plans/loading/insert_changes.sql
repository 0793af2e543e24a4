SELECT line_no, 'c' AS op,
    (SELECT coalesce(max(id), 0) FROM shop_customers) + row_number() OVER (ORDER BY line_no) AS id,
    name, email, TIMESTAMP '2025-04-01' AS created_at, TIMESTAMP '2025-04-01' AS updated_at
FROM (
    SELECT line_no, name, email
    FROM staged_customers ANTI JOIN shop_customers USING (email)
    WHERE length(name) <= 100 AND length(email) <= 100
    QUALIFY line_no = min(line_no) OVER (PARTITION BY email)
)
