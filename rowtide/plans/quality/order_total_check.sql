SELECT o.id, total_amount, count(i.id) AS item_count,
    coalesce(sum(quantity::DECIMAL(20, 0) * price), 0) AS item_total,
    total_amount - item_total AS difference
FROM current_order_rows o LEFT JOIN current_items i ON i.order_id = o.id
GROUP BY o.id, total_amount
HAVING total_amount IS DISTINCT FROM item_total
