"""A directory of Parquet tables with a versioned commit log.

Spark reads and writes all data. This module only adds what plain Parquet lacks: a small manifest
per commit that lists the folders in each table. Folders are immutable and commit files are created
atomically, so readers see either all or none of a transaction, even across tables.

A lake supports one writer at a time. This module never deletes committed files;
:meth:`Lake.unused_folders` lists the folders that a retention tool may remove.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field, replace
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnotnull, lit, struct
from pyspark.sql.types import StructType

from rowtide.functions.logic import all_of
from rowtide.functions.times import now_ms
from rowtide.lake.schema import check_evolution
from rowtide.operators.pruning import prune_by_key_ranges
from rowtide.operators.skew import is_broadcastable, lookup_join
from rowtide.operators.state import get_latest_per_key
from rowtide.sources.files import MARKER_OPTION, HadoopPath, write_new_table

logger = logging.getLogger(__name__)

# Keyed tables are merge-on-read: the row with the highest sequence is current for each key.
# Deletes are retained as tombstones so that a late-arriving change cannot restore the key.
SEQUENCE, DELETED = "_sequence", "_deleted"
# At or above this size, pruning a table scan is worth the cost of a few small extra jobs.
LARGE_TABLE_BYTES = 64 * 2**20


class ExpiredVersionError(LookupError):
    """The requested version existed but is no longer retained."""


@dataclass(frozen=True)
class Part:
    """A folder of data files.

    When known, ``lsn_range`` gives the LSN bounds of its rows, and ``settled`` indicates that it
    contains no duplicate keys.
    """

    folder: str
    files: int
    size: int
    partition: str | None = None
    lsn_range: Sequence[int] | None = None
    settled: bool = False


@dataclass(frozen=True)
class Table:
    schema: StructType
    key: Sequence[str] = ()
    partition_by: str | None = None
    parts: Sequence[Part] = ()

    @property
    def size(self) -> int:
        return sum(part.size for part in self.parts)

    @property
    def is_large(self) -> bool:
        return self.size >= LARGE_TABLE_BYTES

    @property
    def is_settled(self) -> bool:
        """Whether the table is known to have one row per key, so reads need no shuffle."""
        return len(self.parts) == 1 and self.parts[0].settled

    def to_json(self) -> dict[str, Any]:
        parts = [asdict(part) for part in self.parts]
        return {**vars(self), "schema": self.schema.jsonValue(), "parts": parts}

    @classmethod
    def from_json(cls, entry: dict[str, Any]) -> Table:
        parts = [Part(**part) for part in entry["parts"]]
        return cls(
            **{**entry, "schema": StructType.fromJson(entry["schema"]), "parts": parts}
        )


@dataclass
class Version:
    """A snapshot of all tables at one commit. ``notes`` holds job state committed with them."""

    lake: Lake
    number: int = -1
    tables: dict[str, Table] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    committed_ms: int | None = None

    def table(self, name: str) -> Table:
        if name not in self.tables:
            raise LookupError(
                f"version {self.number} of {self.lake.path} has no table {name!r}"
            )
        return self.tables[name]

    def parts(self, name: str) -> Sequence[Part]:
        """Return the table's parts, newest last, or an empty list if the table does not exist."""
        return self.tables[name].parts if name in self.tables else []

    def read(
        self,
        name: str,
        where: Column | None = None,
        among: DataFrame | None = None,
        by_key: bool = False,
    ) -> DataFrame:
        """Read a table. For a keyed table, return the current row for each key.

        ``where`` is a predicate and ``among`` holds the keys, or values of one column, to look up.
        Both apply before deduplication, so they may only use columns that never change for a key.
        ``by_key`` hints that the caller will shuffle the result by key anyway.
        """
        table = self.table(name)
        df = self.stored(name) if among is None else self.stored_among(name, among)
        if where is not None:
            df = df.where(where)
        if not table.key:
            return df
        if not table.is_settled:
            avoid_shuffle = where is None and among is None and not by_key
            df = (
                self._settled(name)
                if avoid_shuffle
                else get_latest_per_key(df, table.key, SEQUENCE)
            )
        return df.where(~col(DELETED)).drop(SEQUENCE, DELETED)

    def _settled(self, name: str) -> DataFrame:
        """Return the latest row per key, without shuffling the base part if the delta is small."""
        table = self.table(name)
        *delta_parts, base_part = sorted(
            table.parts, key=lambda part: (part.settled, part.size)
        ) or [None]
        if not (
            base_part
            and base_part.settled
            and is_broadcastable(self.stored(name, delta_parts).count())
        ):
            return get_latest_per_key(self.stored(name), table.key, SEQUENCE)

        def broadcast_join(
            left_df: DataFrame, right_df: DataFrame, condition: Column, how: str
        ) -> DataFrame:
            sequences_df = broadcast(
                right_df.select(struct(*table.key, SEQUENCE).alias("_rival"))
            )
            same_key = all_of(
                col(column).eqNullSafe(col("_rival")[column]) for column in table.key
            )
            return left_df.join(sequences_df, same_key & condition, how)

        base_df = self.stored(name, [base_part])
        delta_df = self.stored(name, delta_parts)
        left_seq = col(SEQUENCE)
        right_seq = col("_rival")[SEQUENCE]
        # A base row can be newer than a late-arriving change. Such rows never outnumber the delta.
        newer_base_df = broadcast_join(
            base_df, delta_df, left_seq >= right_seq, "left_semi"
        )
        newer_delta_df = broadcast_join(
            delta_df, newer_base_df, left_seq <= right_seq, "left_anti"
        )
        unchanged_df = broadcast_join(
            base_df, delta_df, left_seq < right_seq, "left_anti"
        )
        return unchanged_df.union(
            get_latest_per_key(newer_delta_df, table.key, SEQUENCE)
        )

    def stored_among(
        self, name: str, lookup_df: DataFrame, parts: Sequence[Part] | None = None
    ) -> DataFrame:
        """Return the :meth:`stored` rows matching the distinct keys or values in ``lookup_df``.

        Matching is null-safe on the table key; on any other column, nulls never match.
        """
        table = self.table(name)
        df = self.stored(name, parts)
        lookup_column = lookup_df.columns[0]
        if table.is_large:
            df = prune_by_key_ranges(df, lookup_df.select(lookup_column))
        if lookup_df.columns != table.key:
            matched_df = lookup_join(
                df.where(isnotnull(lookup_column)),
                lookup_df,
                lookup_column,
                "left_semi",
            )
            return matched_df.select(df.columns)
        # A full key occurs at most twice per folder, so no skew handling is needed.
        same_key = all_of(
            col(column).eqNullSafe(col("_wanted")[column]) for column in table.key
        )
        return df.join(
            lookup_df.select(struct("*").alias("_wanted")), same_key, "left_semi"
        )

    def stored(self, name: str, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read the raw rows in the given parts (all by default), including superseded rows."""
        table, spark = self.table(name), self.lake.spark
        parts = table.parts if parts is None else parts
        if not parts:
            null_columns = [
                lit(None).cast(f.dataType).alias(f.name) for f in table.schema
            ]
            return spark.range(0).select(null_columns).limit(0)
        reader = spark.read.schema(table.schema)
        if table.partition_by:
            reader = reader.option("basePath", f"{self.lake.path}/{name}")
        df = reader.parquet(*(f"{self.lake.path}/{part.folder}" for part in parts))
        return df.select(table.schema.names)


@dataclass
class Transaction(Version):
    """The next, uncommitted version. Reads see the transaction's own writes."""

    cleanup: ExitStack = field(default_factory=ExitStack)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result for the duration of the transaction.

        It is written alongside the tables, so it survives executor loss, and the optimizer knows
        its actual size when deciding whether to broadcast it.
        """
        folder = self.lake.root / f"_staging/{uuid.uuid4().hex}"
        self.cleanup.enter_context(folder.temporary_folder())
        return write_new_table(df, f"{folder.path}/rows")

    def declare(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> Table:
        """Create the table, or evolve the existing table to this schema.

        New columns and widened types are accepted, so a job can be restarted with an extended
        table definition. Any other change is rejected.
        """
        declared = Table(schema.toNullable(), list(key), partition_by)
        table = self.tables.get(name, declared)
        if (table.key, table.partition_by) != (declared.key, declared.partition_by):
            raise ValueError(
                f"{name!r} has key {table.key} and partitions by {table.partition_by}"
            )
        check_evolution(name, table.schema, declared.schema)
        self.tables[name] = replace(table, schema=declared.schema)
        return self.tables[name]

    def write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> list[Part]:
        """Write rows to new, unattached folders, one per value of ``partition_by``."""
        folder = f"{name}/write=w{uuid.uuid4().hex}"
        target = self.lake.root / folder
        self.cleanup.enter_context(target.removed_on_failure())
        writer = rows.write.option(MARKER_OPTION, False)
        writer.parquet(target.path, partitionBy=partition_by)
        if not partition_by:
            return [Part(folder, *target.usage())]
        return [
            Part(
                f"{folder}/{child}", *(target / child).usage(), child.partition("=")[2]
            )
            for child in target.children()
        ]

    def attach(
        self, name: str, parts: Sequence[Part], instead_of: Sequence[Part] = ()
    ) -> None:
        """Add written parts to a table, replacing any listed in ``instead_of``."""
        table = self.table(name)
        replaced_folders = {part.folder for part in instead_of}
        retained_parts = [
            part for part in table.parts if part.folder not in replaced_folders
        ]
        self.tables[name] = replace(table, parts=[*retained_parts, *parts])

    def append(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append rows to an unkeyed table and return them as read back from storage."""
        self.declare(name, rows.schema, partition_by=partition_by)
        parts = self.write(name, rows, partition_by)
        self.attach(name, parts)
        return self.stored(name, parts)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite an unkeyed table with ``rows``."""
        table = self.declare(name, rows.schema)
        self.attach(name, self.write(name, rows), instead_of=table.parts)


class Lake:
    """The tables under one root folder. Versions are numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, path)
        self.path = self.root.path
        self._newest_seen = -1

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a table as of the given version, by default the latest."""
        return self.version(version).read(name)

    def version(self, number: int | None = None) -> Version:
        """Load the given version, by default the latest, which is empty before the first commit."""
        if number is None:
            latest = self.newest()
            return self._load(latest) if latest >= 0 else Version(self)
        if number < 0 or number > self.newest():
            raise LookupError(f"{self.path} has no version {number}")
        if number < self.oldest():
            raise ExpiredVersionError(
                f"version {number} of {self.path} has expired; the oldest kept is {self.oldest()}"
            )
        return self._load(number)

    def versions(self) -> Iterator[Version]:
        """Iterate over all retained versions, oldest first."""
        return map(self._load, range(self.oldest(), self.newest() + 1))

    def newest(self) -> int:
        """Return the latest version number, or -1. Exponential search avoids listing the log."""
        stride = 1
        while stride:
            if self._commit_file(self._newest_seen + stride).exists():
                self._newest_seen += stride
                stride *= 2
            else:
                stride //= 2
        return self._newest_seen

    def oldest(self) -> int:
        """Return the number of the oldest retained version."""
        return max(map(int, (self.root / "_kept_from").children()), default=0)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically commit the block's writes as a new version, or commit nothing on failure.

        Raises :class:`FileExistsError` if a concurrent writer has committed first.
        """
        base = self.version()
        tx = Transaction(self, base.number + 1, dict(base.tables), dict(base.notes))
        with tx.cleanup:
            yield tx
        if (tx.tables, tx.notes) != (base.tables, base.notes):
            tables = {name: table.to_json() for name, table in tx.tables.items()}
            manifest = json.dumps(
                {"tables": tables, "notes": tx.notes, "committed_ms": now_ms()}
            )
            self._commit_file(tx.number).create_text(manifest)
            logger.info("committed version %d of %s", tx.number, self.path)

    def expire(self, keep: int) -> None:
        """Expire all but the latest ``keep`` versions."""
        if keep < 1:
            raise ValueError("the newest version must be kept")
        oldest_retained = self.newest() - keep + 1
        if oldest_retained > self.oldest():
            (self.root / f"_kept_from/{oldest_retained}").create_text("")

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left behind by expired versions and killed writers.

        They are safe to delete, provided that no writer was running while they were listed.
        """
        tables = (
            table for version in self.versions() for table in version.tables.values()
        )
        referenced = {part.folder for table in tables for part in table.parts}
        ancestors = {
            str(parent)
            for folder in referenced
            for parent in PurePosixPath(folder).parents
        }

        def find_unreferenced(folder: str) -> Iterator[str]:
            for child in (
                f"{folder}/{name}" for name in (self.root / folder).children()
            ):
                if child in ancestors:
                    yield from find_unreferenced(child)
                elif child not in referenced:
                    yield f"{self.path}/{child}"

        return [
            folder
            for name in sorted(self.version().tables)
            for folder in find_unreferenced(name)
        ]

    def _commit_file(self, number: int) -> HadoopPath:
        return self.root / f"_commits/{number:012d}.json"

    def _load(self, number: int) -> Version:
        manifest = json.loads(self._commit_file(number).read_text())
        tables = {
            name: Table.from_json(table) for name, table in manifest["tables"].items()
        }
        return Version(
            self, number, tables, manifest["notes"], manifest["committed_ms"]
        )
