SELECT line_no,
    coalesce(
        s.id, coalesce(max(s.id) OVER (), 0) + row_number() OVER (PARTITION BY s.id ORDER BY line_no)
    ) AS id,
    s.id IS NULL AS assigned
FROM staged_order_items s
