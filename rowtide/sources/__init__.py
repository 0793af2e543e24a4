"""Readers and writers for files, topics and databases."""
