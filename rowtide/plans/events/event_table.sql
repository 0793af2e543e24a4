SELECT record_id, table_name FROM feed_labels
