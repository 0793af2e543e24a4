"""Combinators for conditions generated from table specs."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def first_match(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Return the string for the first true condition, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for condition, value in cases:
        case_expr = case_expr.when(condition, value)
    return case_expr


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~left.eqNullSafe(right)
