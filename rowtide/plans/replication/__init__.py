"""Table replication from a source to a lake."""
