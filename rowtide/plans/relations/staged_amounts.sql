-- Every amount text in the dump that is valid, with its value in cents rounded by hand.
WITH split AS (
    SELECT text, regexp_extract(
        trim(text, ' '), '^([+-]?)0*([0-9]{1,8})(?:[.]([0-9]+))?$', ['sign', 'whole', 'places']
    ) AS part
    FROM (SELECT total_amount AS text FROM staged_orders UNION SELECT price FROM staged_order_items)
), counted AS (
    SELECT text, part.sign, ((part.whole || rpad(part.places, 3, '0'))::BIGINT + 5) // 10 AS cents
    FROM split
    WHERE part.whole <> ''
)
SELECT text, (if(sign = '-', -cents, cents) * 0.01)::DECIMAL(10, 2) AS amount
FROM counted
WHERE cents < 10000000000
