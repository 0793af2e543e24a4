SELECT * FROM feed_fields
