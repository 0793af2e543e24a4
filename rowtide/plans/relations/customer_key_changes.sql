-- Positions at which the customer log has exactly one delete and one create.
SELECT lsn, min(id) FILTER (op = 'd') AS old_id, min(id) FILTER (op = 'c') AS new_id
FROM (SELECT DISTINCT lsn, id, op FROM customer_log)
GROUP BY lsn
HAVING list_sort(list(op)) = ['c', 'd']
