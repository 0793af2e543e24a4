"""Serialize typed rows as JSON change events."""
