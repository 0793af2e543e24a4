WITH members AS (
    SELECT id, date_trunc('month', created_at)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM current_customers
    WHERE created_at IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date::DATE)::INTEGER AS months_since,
    cohort_size, count(DISTINCT m.id) AS buyers, buyers / cohort_size AS retention,
    coalesce(sum(total_amount), 0) AS revenue
FROM members m JOIN current_order_rows o ON o.customer_id = m.id
WHERE order_date IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
