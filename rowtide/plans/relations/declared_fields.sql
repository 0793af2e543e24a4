-- The columns of the three source tables.
SELECT * FROM (VALUES
    ('customers', 'id', 'bigint', true),
    ('customers', 'name', 'text', true),
    ('customers', 'email', 'text', true),
    ('customers', 'created_at', 'bigint', false),
    ('customers', 'updated_at', 'bigint', false),
    ('orders', 'id', 'bigint', true),
    ('orders', 'customer_id', 'bigint', false),
    ('orders', 'order_date', 'bigint', false),
    ('orders', 'total_amount', 'decimal', true),
    ('orders', 'status', 'text', true),
    ('order_items', 'id', 'bigint', true),
    ('order_items', 'order_id', 'bigint', false),
    ('order_items', 'product_name', 'text', true),
    ('order_items', 'quantity', 'int', true),
    ('order_items', 'price', 'decimal', true)
) AS t (table_name, field_name, carried_as, required)
