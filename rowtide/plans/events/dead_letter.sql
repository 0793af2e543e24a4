SELECT record_id, reason, body FROM feed_screened WHERE reason IS NOT NULL
