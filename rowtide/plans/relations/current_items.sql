SELECT id, order_id, product_name, quantity, price
FROM item_steps
QUALIFY step = max(step) OVER (PARTITION BY id) AND op <> 'd'
