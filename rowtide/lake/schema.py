"""Compatibility checks for evolving a table's schema without rewriting its data files."""

from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

# Parquet data of one type can be read losslessly as any later type in the same chain.
_TYPE_WIDENING_CHAINS = (
    [ByteType(), ShortType(), IntegerType(), LongType()],
    [FloatType(), DoubleType()],
)


class IncompatibleSchemaError(ValueError):
    """Existing rows cannot be read with the proposed schema."""


def check_evolution(name: str, old_schema: StructType, new_schema: StructType) -> None:
    """Validate a schema change, allowing only new nullable columns and type widening."""
    errors = [
        f"{column_name} would be dropped"
        for column_name in old_schema.names
        if column_name not in new_schema.names
    ]
    for new_field in new_schema:
        old_field = (
            old_schema[new_field.name] if new_field.name in old_schema.names else None
        )
        if not new_field.nullable and (old_field is None or old_field.nullable):
            errors.append(f"{new_field.name} would be required")
        if old_field is not None and not _is_same_or_wider(
            new_field.dataType, old_field.dataType
        ):
            types = old_field.dataType.simpleString(), new_field.dataType.simpleString()
            errors.append(
                f"{new_field.name} cannot change from {types[0]} to {types[1]}"
            )
    if errors:
        raise IncompatibleSchemaError(f"cannot evolve {name!r}: {'; '.join(errors)}")


def _is_same_or_wider(new_type: DataType, old_type: DataType) -> bool:
    if isinstance(new_type, DecimalType) and isinstance(old_type, DecimalType):
        scale_increase = new_type.scale - old_type.scale
        return 0 <= scale_increase <= new_type.precision - old_type.precision
    chains = (chain for chain in _TYPE_WIDENING_CHAINS if old_type in chain)
    return new_type == old_type or any(
        new_type in chain[chain.index(old_type) :] for chain in chains
    )
