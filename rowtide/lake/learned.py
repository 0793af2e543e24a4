"""Lake tables whose schemas are inferred from incoming events.

An inferred column is stored with the type of its first values. If a value of a different type
arrives, later rows are stored as JSON in a second column and earlier values are converted on
read. Existing data is never rewritten.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, to_json

from rowtide.lake.store import Transaction, Version

BIGINT = "bigint"
BOOLEAN = "boolean"
STRING = "string"
JSON = "json"
LSN = "_lsn"

_METADATA_KEY = "learned tables"


@dataclass(frozen=True)
class InferredTable:
    """A source table's initial columns (``started``) and each ``added`` column's type history."""

    schema: str
    name: str
    started: list[str]
    added: Mapping[str, list[str]] = field(default_factory=dict)

    @property
    def stored_name(self) -> str:
        return f"{_sanitize_name(self.schema)}.{_sanitize_name(self.name)}"

    def learn(self, observed_types: Mapping[str, Collection[str]]) -> InferredTable:
        """Return a copy of this table updated with the types observed for each column."""
        added = dict(self.added)
        for column_name in sorted(observed_types.keys() - self.started):
            types = {*added.get(column_name, ()), *observed_types[column_name]}
            current_type = types.pop() if len(types) == 1 else JSON
            added[column_name] = list(
                dict.fromkeys([*added.get(column_name, ()), current_type])
            )
        return replace(self, added=added)

    def value(self, column_name: str) -> Column:
        """Return an expression that reads an added column from stored rows as its current type."""
        *previous_cols, current_col = (
            col(stored_column_name(column_name, type_name))
            for type_name in self.added[column_name]
        )
        return coalesce(
            current_col, *(to_json(column.cast("variant")) for column in previous_cols)
        )

    def read(self, version: Version) -> DataFrame:
        """Return the current rows with their source column names and ``_lsn``."""
        added_cols = (
            self.value(column_name).alias(column_name) for column_name in self.added
        )
        return version.read(self.stored_name).select(*self.started, *added_cols, LSN)


def get_inferred_tables(version: Version) -> list[InferredTable]:
    return [
        InferredTable(**entry)
        for entry in version.notes.get(_METADATA_KEY, {}).values()
    ]


def save_inferred_tables(tx: Transaction, tables: Collection[InferredTable]) -> None:
    """Save the inferred schemas in the transaction metadata so they commit with the data."""
    entries = {table.stored_name: asdict(table) for table in tables}
    tx.notes[_METADATA_KEY] = tx.notes.get(_METADATA_KEY, {}) | entries


def stored_column_name(column_name: str, type_name: str) -> str:
    return f"{_sanitize_name(column_name)}__{type_name}"


def _sanitize_name(name: str) -> str:
    """Return a name that is safe for paths and columns and avoids case-insensitive collisions."""
    if re.fullmatch("[a-z][a-z0-9_]{0,62}", name):
        return name
    slug = re.sub("[^a-z0-9]+", "_", name.lower())[:40]
    return f"0_{slug}_{hashlib.sha256(name.encode()).hexdigest()[:16]}"
