"""Source table specifications and the schemas derived from them.

These specs drive the rest of the package, so capturing another table requires only its name,
columns and primary key, with no new code.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# CDC operation codes: snapshot read, create, update, delete.
READ, CREATE, UPDATE, DELETE = "r", "c", "u", "d"
OPERATIONS = (READ, CREATE, UPDATE, DELETE)

# Log sequence number (LSN) at which snapshot rows are published.
SNAPSHOT_LSN = 0
# Sort position of snapshot rows, which precedes every possible LSN.
SNAPSHOT_POSITION = -(2**63)


def old(name: str) -> str:
    """Return the name of the change-log column that holds a column's before-image value."""
    return f"old_{name}"


@dataclass(frozen=True)
class ColumnSpec:
    """A source table column and the constraints its database enforces.

    ``parent`` names the table that a foreign key references. ``default_now`` columns default to
    the current timestamp when an insert omits them; ``touched`` columns are set to it on every
    update.
    """

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    unique: bool = False
    parent: str | None = None
    default_now: bool = False
    touched: bool = False

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> ColumnSpec:
        """Build from a JSON object whose ``type`` is in Spark's notation, like ``"long"``."""
        field = StructField.fromJson({"name": config["name"], "type": config["type"]})
        return cls(**{**config, "type": field.dataType})


@dataclass(frozen=True)
class TableSpec:
    """A source table. Its primary ``key`` is a single column of any type or a composite key."""

    name: str
    columns: tuple[ColumnSpec, ...]
    key: str | tuple[str, ...] = "id"
    schema: str = "public"

    def __post_init__(self) -> None:
        if not self.keys or not set(self.keys) <= set(self.names):
            raise ValueError(f"table {self.name!r} has no key column {self.key!r}")
        log_names = [name.lower() for name in self.log_schema.names]
        duplicates = sorted({name for name in log_names if log_names.count(name) > 1})
        if duplicates:
            raise ValueError(
                f"columns {duplicates} would occur twice in the log of {self.name!r}"
            )

    @classmethod
    def of(cls, name: str, ddl: str, *key: str) -> TableSpec:
        """Build a spec without column constraints from DDL like ``"code string, stock int"``."""
        fields = StructType.fromDDL(ddl)
        return cls(
            name, tuple(ColumnSpec(field.name, field.dataType) for field in fields), key
        )

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> TableSpec:
        """Build from a JSON object with the same fields as this class."""
        key = config.get("key", cls.key)
        columns = tuple(map(ColumnSpec.from_dict, config["columns"]))
        key = key if isinstance(key, str) else tuple(key)
        return cls(**{**config, "columns": columns, "key": key})

    @property
    def keys(self) -> list[str]:
        return [self.key] if isinstance(self.key, str) else list(self.key)

    @property
    def sole_key(self) -> str:
        """The single key column, for operations that do not support composite keys."""
        if len(self.keys) > 1:
            raise ValueError(
                f"this needs a key of one column, but {self.name!r} has {self.keys}"
            )
        return self.keys[0]

    @property
    def has_integer_key(self) -> bool:
        return len(self.keys) == 1 and isinstance(
            self.column(self.sole_key).type, IntegralType
        )

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def values(self) -> list[ColumnSpec]:
        """All non-key columns."""
        return [column for column in self.columns if column.name not in self.keys]

    @property
    def value_names(self) -> list[str]:
        return [column.name for column in self.values]

    @property
    def unique_names(self) -> list[str]:
        """The primary key, followed by every other column with a unique constraint."""
        return [
            self.sole_key,
            *(column.name for column in self.values if column.unique),
        ]

    @property
    def foreign_keys(self) -> list[ColumnSpec]:
        return [column for column in self.columns if column.parent]

    def column(self, name: str) -> ColumnSpec:
        return self.columns[self.names.index(name)]

    def only(self, *names: str) -> TableSpec:
        """Return a copy of this spec with only the key and the named columns."""
        selected = (*self.keys, *names)
        return replace(
            self, columns=tuple(c for c in self.columns if c.name in selected)
        )

    @property
    def row_schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.type) for column in self.columns]
        )

    @property
    def log_schema(self) -> StructType:
        """The change-log schema: one row per change, identified by ``lsn`` and the key.

        ``ts_ms`` is the source commit time and ``capture_ms`` the capture time. The value columns
        hold the after image. The ``old_`` columns hold the before image, but only where
        ``has_old`` is set, because many sources send only the key.
        """
        return StructType(
            [
                StructField("lsn", LongType()),
                *(StructField(name, self.column(name).type) for name in self.keys),
                StructField("op", StringType()),
                StructField("tx_id", LongType()),
                StructField("ts_ms", LongType()),
                StructField("capture_ms", LongType()),
                *(StructField(column.name, column.type) for column in self.values),
                StructField("has_old", BooleanType()),
                *(StructField(old(column.name), column.type) for column in self.values),
            ]
        )

    def as_log(self, rows: DataFrame, **overrides: Column) -> DataFrame:
        """Conform ``rows`` to the change-log schema, applying any column ``overrides``.

        Missing columns are null, except ``has_old``, which defaults to false.
        """
        columns = {
            "has_old": lit(False),
            **{name: rows[name] for name in rows.columns},
            **overrides,
        }
        return rows.select(
            [
                columns.get(field.name, lit(None))
                .try_cast(field.dataType)
                .alias(field.name)
                for field in self.log_schema
            ]
        )


def snapshot_to_changes(
    rows: DataFrame, spec: TableSpec, snapshot_ms: int | None
) -> DataFrame:
    """Convert snapshot rows to read changes timestamped with the snapshot time."""
    snapshot_ts = lit(snapshot_ms)
    return spec.as_log(
        rows,
        op=lit(READ),
        lsn=lit(SNAPSHOT_LSN),
        ts_ms=snapshot_ts,
        capture_ms=snapshot_ts,
    )


@dataclass(frozen=True)
class TableHistory:
    """A table's snapshot and the log of its subsequent changes.

    The log may be out of order and contain duplicates. For streaming jobs it is a streaming
    DataFrame. Capture also accepts a table without a snapshot or without a log.
    """

    spec: TableSpec
    snapshot: DataFrame | None
    log: DataFrame | None
    snapshot_ms: int | None = None

    @property
    def spark(self) -> SparkSession:
        return (self.snapshot if self.log is None else self.log).sparkSession

    def where(self, condition: Column) -> TableHistory:
        """Return a copy of this history with the log filtered by ``condition``."""
        return replace(self, log=self.log.where(condition))

    def only(self, *names: str) -> TableHistory:
        """Return a copy of this history whose spec has only the key and the named columns."""
        return replace(self, spec=self.spec.only(*names))

    def rows(self) -> DataFrame:
        """Union the snapshot and log in the log schema, adding ``position`` to order rows per key."""
        snapshot_changes = snapshot_to_changes(
            self.snapshot, self.spec, self.snapshot_ms
        )
        return snapshot_changes.withColumn(
            "position", lit(SNAPSHOT_POSITION)
        ).unionByName(
            self.log.withColumn("position", col("lsn")), allowMissingColumns=True
        )
