SELECT table_name, id, op, lsn, before_json, after_json FROM encoded_rows WHERE NOT is_snapshot
