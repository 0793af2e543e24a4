"""Parsing and aggregation of exact decimal amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, trim, when
from pyspark.sql.types import DecimalType

TOTAL_TYPE = DecimalType(38, 2)

_PLAIN_NUMBER = r"\A[+-]?[0-9]+([.][0-9]+)?\z"


def parse_amount(text: Column, amount_type: DecimalType) -> Column:
    """Parse a user-entered amount, returning null if it is not a plain decimal or overflows.

    Surrounding spaces are trimmed and extra decimal places are rounded half away from zero.
    """
    trimmed = trim(text)
    return when(trimmed.rlike(_PLAIN_NUMBER), trimmed.try_cast(amount_type))


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate the non-null amounts into an exact sum, or 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))
