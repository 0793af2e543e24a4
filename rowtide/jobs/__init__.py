"""Batch jobs that write data. A job never overwrites or deletes data that it did not create."""
