"""Loading dumps and running DML statements against the source tables."""
