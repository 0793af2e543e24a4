-- Grows each order's sets one product at a time, keeping only those that are still frequent.
WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, product_name
    FROM current_items
    WHERE order_id IS NOT NULL AND product_name IS NOT NULL
), grown AS (
    SELECT order_id, []::VARCHAR[] AS products, count(*) OVER () AS baskets
    FROM (SELECT DISTINCT order_id FROM contents)
    UNION ALL
    SELECT order_id, list_append(g.products, product_name), baskets
    FROM grown g JOIN contents USING (order_id)
    WHERE len(g.products) = 0 OR product_name > g.products[-1]
    QUALIFY count(*) OVER (PARTITION BY g.products, product_name) >= greatest(5, baskets / 1000)
)
SELECT products, len(products)::INTEGER AS set_size, count(*) AS basket_count,
    count(*) / baskets AS support
FROM grown
WHERE len(products) > 1
GROUP BY products, baskets
