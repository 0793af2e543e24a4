WITH RECURSIVE endings AS (
    SELECT id, new_id
    FROM (SELECT * FROM customer_steps QUALIFY step = max(step) OVER (PARTITION BY id) AND op = 'd')
    LEFT JOIN customer_key_changes USING (lsn)
), gone AS (
    SELECT id FROM endings WHERE new_id IS NULL
    UNION
    SELECT e.id FROM endings e JOIN gone g ON g.id = e.new_id
)
SELECT id, coalesce(lsn, 0) AS lsn, op, erased,
    if(erased, NULL, name) AS name, if(erased, NULL, email) AS email,
    if(erased, NULL, old_name) AS old_name, if(erased, NULL, old_email) AS old_email
FROM (SELECT *, id IN (SELECT id FROM gone) AS erased FROM customer_steps)
