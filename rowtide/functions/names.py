"""Allowlists for schema and table names.

An allowlist is a comma-separated list of regular expressions; whitespace is not trimmed. A name
is allowed if it fully matches any pattern, ignoring ASCII case, so ``public.orders`` does not
match ``public.orders_old``.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit


def matches_any_pattern(name: Column, patterns: str) -> Column:
    """Check whether the name fully matches any of the comma-separated patterns."""
    return reduce(
        operator.or_, (name.rlike(rf"(?i)\A(?:{p})\z") for p in patterns.split(","))
    )


def is_allowed(schema: Column, table: Column, schemas: str, tables: str) -> Column:
    """Check whether the schema matches ``schemas`` and ``schema.table`` matches ``tables``."""
    return matches_any_pattern(schema, schemas) & matches_any_pattern(
        concat(schema, lit("."), table), tables
    )
