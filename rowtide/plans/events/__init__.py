"""Parse, label, filter and validate raw JSON events."""
