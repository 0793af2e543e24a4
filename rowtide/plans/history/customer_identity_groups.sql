WITH RECURSIVE addresses AS (
    SELECT DISTINCT id, translate(
        trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS address
    FROM customer_steps
), links AS (
    SELECT DISTINCT a.id, b.id AS other
    FROM addresses a JOIN addresses b USING (address)
    WHERE address <> ''
), reached AS (
    SELECT DISTINCT id, id AS other FROM addresses
    UNION
    SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
