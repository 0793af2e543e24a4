"""Encoding and decoding of typed column values in JSON row images.

Decimals are encoded as strings at full scale, because most consumers would parse a JSON number
as a float. Timestamps are encoded as epoch microseconds and dates as epoch days.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    struct,
    timestamp_micros,
    to_json,
    try_to_binary,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowtide.functions.json_values import (
    as_text,
    is_null_or_missing,
    is_integer,
    is_string,
    get_json_type,
)
from rowtide.functions.logic import all_of
from rowtide.functions.times import from_micros, to_micros
from rowtide.model import TableSpec


def encode(value: Column, data_type: DataType) -> Column:
    """Convert a value of ``data_type`` to its wire representation for JSON serialization."""
    match data_type:
        case DecimalType():
            return value.try_cast("string")
        case TimestampNTZType():
            return to_micros(value)
        case TimestampType():
            return unix_micros(value)
        case DateType():
            return unix_date(value)
        case _:
            return value


def json_kind(data_type: DataType) -> str:
    """Return the JSON type used to encode ``data_type``."""
    match data_type:
        case StringType() | DecimalType() | BinaryType():
            return "string"
        case BooleanType():
            return "boolean"
        case ArrayType():
            return "array"
        case MapType() | StructType():
            return "object"
        case _:
            return "number"


def conforms_to_type(value: Column, data_type: DataType) -> Column:
    """Check that a JSON value strictly matches the :func:`encode` format; may return null."""
    match data_type:
        case StringType():
            return is_string(value)
        case DecimalType():
            return as_text(value).rlike(_decimal_pattern(data_type))
        case LongType() | TimestampNTZType() | TimestampType():
            return is_integer(value)
        case IntegralType() | DateType():
            return is_integer(value) & restore(value, data_type).isNotNull()
        case _:
            return (get_json_type(value) == json_kind(data_type)) & restore(
                value, data_type
            ).isNotNull()


def restore(value: Column, data_type: DataType) -> Column:
    """Convert an already validated JSON value to ``data_type``."""
    match data_type:
        case TimestampNTZType():
            return from_micros(value.try_cast("bigint"))
        case TimestampType():
            return timestamp_micros(value.try_cast("bigint"))
        case DateType():
            return date_from_unix_date(value.try_cast("int"))
        case BinaryType():
            return try_to_binary(value.try_cast("string"), lit("base64"))
        case _:
            return value.try_cast(data_type)


def decode(value: Column, data_type: DataType) -> Column:
    """Decode a JSON value as ``data_type``, returning null if it does not conform."""
    return when(conforms_to_type(value, data_type), restore(value, data_type))


def encode_image(spec: TableSpec, get_column: Callable[[str], Column] = col) -> Column:
    """Encode a table row as a struct for :func:`json_with_nulls`, in declared column order."""
    return struct(
        [encode(get_column(c.name), c.type).alias(c.name) for c in spec.columns]
    )


def image_conforms_to_schema(image: Column, spec: TableSpec) -> Column:
    """Check whether a struct of JSON fields can be stored in the table without data loss."""
    return all_of(
        coalesce(conforms_to_type(image[column.name], column.type), lit(False))
        | (lit(not column.required) & is_null_or_missing(image[column.name]))
        for column in spec.columns
    )


def json_with_nulls(value: Column) -> Column:
    """Serialize to compact JSON with explicit nulls, so consumers can tell null from missing."""
    return to_json(value, {"ignoreNullFields": "false"})


def _decimal_pattern(data_type: DecimalType) -> str:
    integer_digits = data_type.precision - data_type.scale
    integer_part = f"[0-9]{{1,{integer_digits}}}" if integer_digits else "0"
    fractional_part = f"[.][0-9]{{{data_type.scale}}}" if data_type.scale else ""
    return rf"\A-?{integer_part}{fractional_part}\z"
