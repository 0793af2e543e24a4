SELECT record_id, 'postgresql_cdc' AS topic, NULL::VARCHAR AS record_key, body FROM change_feed
