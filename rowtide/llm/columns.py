"""Helpers for literal columns and temporary column names."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, lit


def collection_lit(value: list | dict, ddl: str) -> Column:
    """Build a single literal from a list or dict; ``lit`` would make one JVM call per item."""
    return from_json(lit(json.dumps(value)), ddl)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores as needed to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
