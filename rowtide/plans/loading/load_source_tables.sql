WITH faults AS (
    SELECT table_name, line_no,
        CASE WHEN bool_or(violation = 'not_null') THEN 'null_value'
            WHEN bool_or(violation = 'length') THEN 'too_long' ELSE 'bad_number' END AS fault
    FROM staged_violations
    GROUP BY table_name, line_no
), keyed AS (
    SELECT * REPLACE (coalesce(
        id,
        coalesce(max(id) OVER (PARTITION BY table_name), 0)
            + row_number() OVER (PARTITION BY table_name, id ORDER BY line_no)
    ) AS id)
    FROM staged_lines LEFT JOIN faults USING (table_name, line_no)
), checked AS (
    SELECT *, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN line_no > min(line_no) OVER (PARTITION BY table_name, fault, id) THEN 'duplicate_id'
        WHEN email IS NOT NULL AND line_no > min(line_no) OVER (PARTITION BY fault, email)
            THEN 'duplicate_email'
    END AS refusal
    FROM keyed
), loaded_customers AS (
    SELECT id FROM checked WHERE table_name = 'customers' AND refusal IS NULL
), loaded_orders AS (
    SELECT id FROM checked
    WHERE table_name = 'orders' AND refusal IS NULL
        AND (parent_id IS NULL OR parent_id IN (SELECT id FROM loaded_customers))
)
SELECT table_name, line_no, id, CASE
    WHEN refusal IS NOT NULL THEN refusal
    WHEN parent_id IS NULL THEN 'loaded'
    WHEN table_name = 'orders' AND parent_id IN (SELECT id FROM loaded_customers) THEN 'loaded'
    WHEN table_name = 'order_items' AND parent_id IN (SELECT id FROM loaded_orders) THEN 'loaded'
    ELSE 'missing_parent'
END AS verdict
FROM checked
