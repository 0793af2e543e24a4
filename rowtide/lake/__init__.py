"""Transactional Parquet tables: atomic commits, merges and table maintenance."""

from rowtide.lake.schema import IncompatibleSchemaError
from rowtide.lake.store import ExpiredVersionError, Lake, Transaction, Version

__all__ = [
    "ExpiredVersionError",
    "IncompatibleSchemaError",
    "Lake",
    "Transaction",
    "Version",
]
