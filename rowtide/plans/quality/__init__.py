"""Data quality checks on dumps, change logs, current tables and replicas."""
