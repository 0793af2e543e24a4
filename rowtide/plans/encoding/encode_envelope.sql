SELECT table_name, id, lsn, op, body FROM encoded_rows WHERE NOT is_snapshot
