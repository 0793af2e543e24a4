"""Strictly typed accessors for schemaless JSON in variant columns.

Spark's casts are lenient: they coerce ``"7"`` to a number and ``7`` to a string. These helpers
return a value only if it has the expected JSON type. A missing field is SQL null, which is
distinct from JSON null.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    is_variant_null,
    lit,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructField, StructType, VariantType

# Maps Spark variant type names to JSON types. Apart from objects, all other types are numeric.
_KINDS = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "array"}


def get_value(value: Column, path: str) -> Column:
    """Return the value at a JSON path such as ``$.source.table``. Names must match exactly."""
    return try_variant_get(value, path, "variant")


def members(value: Column, names: Iterable[str], path: str = "$") -> Column:
    """Return the named fields as a struct, or null if there is no object at the path."""
    schema = StructType([StructField(name, VariantType()) for name in names])
    return try_variant_get(value, path, f"struct<{schema.toDDL()}>")


def get_all_members(value: Column, path: str = "$") -> Column:
    """Return all top-level fields as a map, or null if there is no object at the path."""
    return try_variant_get(value, path, "map<string, variant>")


def is_object(value: Column) -> Column:
    return members(value, []).isNotNull()


def is_string(value: Column) -> Column:
    return schema_of_variant(value) == "STRING"


def is_integer(value: Column) -> Column:
    """Check whether the value is a 64-bit integer with no decimal point or exponent."""
    return schema_of_variant(value) == "BIGINT"


def is_null_or_missing(value: Column) -> Column:
    """Check whether the field is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def as_text(value: Column, path: str = "$") -> Column:
    # Only JSON strings can be cast to binary, so this type-checks and extracts in one step.
    return try_variant_get(value, path, "binary").cast("string")


def as_integer(value: Column, path: str = "$") -> Column:
    return when(
        is_integer(get_value(value, path)), try_variant_get(value, path, "bigint")
    )


def get_json_type(value: Column) -> Column:
    """Return the JSON type name, or null if the value is missing.

    The name is ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``.
    """
    json_types = create_map([lit(text) for entry in _KINDS.items() for text in entry])
    type_name = substring_index(schema_of_variant(value), "<", 1)
    # Check for objects first, because inferring their schema would traverse all their fields.
    return when(is_object(value), "object").when(
        value.isNotNull(),
        coalesce(try_element_at(json_types, type_name), lit("number")),
    )


def to_label(value: Column) -> Column:
    """Convert any JSON value to a non-null string, for labelling possibly malformed events.

    Returns ``unknown`` if missing, ``null`` for JSON null, an empty string for an object or
    array, and otherwise the value as a string.
    """
    json_type = get_json_type(value)
    text = value.try_cast("string")
    # A variant drops trailing zeros, which would make 7.0 indistinguishable from the integer 7.
    needs_decimal_point = ~is_integer(value) & text.try_cast("bigint").isNotNull()
    return (
        when(is_string(value), text)
        .when(value.isNull(), "unknown")
        .when(json_type == "null", "null")
        .when(json_type.isin("object", "array"), "")
        .when(needs_decimal_point, concat(text, lit(".0")))
        .otherwise(text)
    )
