SELECT * FROM current_order_rows
