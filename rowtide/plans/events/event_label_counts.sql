SELECT operation, table_name, count(*) AS record_count FROM feed_labels GROUP BY ALL
