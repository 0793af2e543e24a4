-- Each customer's snapshot row, with a null lsn, and distinct changes, numbered in log order.
SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn NULLS FIRST) AS step
FROM (SELECT DISTINCT * FROM customer_log UNION ALL BY NAME SELECT *, 'r' AS op FROM shop_customers)
