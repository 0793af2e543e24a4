"""Predefined queries over a shop's data directory.

Every public function in a subpackage's ``queries`` module takes ``(spark, data_dir)`` and returns
a DataFrame. It runs an operator or job with fixed parameters. Any written output is read back
from a new directory under ``spark.checkpoint.dir``, which is retained until the application
ends.

Where the query can be expressed in SQL, a ``<query>.sql`` file next to the code provides an
independent DuckDB reference implementation. The tests compare the two.
"""
