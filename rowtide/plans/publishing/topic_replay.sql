SELECT * EXCLUDE (topic) FROM change_feed WHERE topic = 'postgresql_cdc'
