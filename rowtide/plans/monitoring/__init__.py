"""Monitoring of change log volume, lag and gaps."""
