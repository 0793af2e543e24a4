"""Metrics and alerts maintained incrementally from change streams."""
