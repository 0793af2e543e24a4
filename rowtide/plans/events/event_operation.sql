SELECT record_id, operation FROM feed_labels
