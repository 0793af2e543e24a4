"""Paths and readers for a shop's data directory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.model import TableHistory, TableSpec
from rowtide.operators.constraints import TableDump
from rowtide.operators.state import current_rows
from rowtide.shop import TABLES
from rowtide.sources import tables

# Timestamp of the table snapshots: 2025-03-01 00:00 UTC.
SNAPSHOT_MS = 1_740_787_200_000
# Midpoint of the four weeks covered by the logs: 2025-03-15 00:00 UTC.
MID_MONTH_MS = 1_741_996_800_000
# Fixed current time, so that time-dependent queries are deterministic.
CLOCK = datetime(2025, 4, 1)
CLOCK_MS = 1_743_465_600_000
# Number of commits a backfill is split into.
BACKFILL_BATCHES = 3

_LOG_TABLES = {
    "customers": "customer_log",
    "orders": "order_log",
    "order_items": "order_item_log",
}
_OMITTED_DUMP_COLUMNS = {
    "customers": ["updated_at"],
    "orders": ["order_date"],
    "order_items": [],
}


@dataclass(frozen=True)
class ShopData:
    """Reader for tables stored as ``<folder>/<name>.parquet``, each a file or a directory."""

    spark: SparkSession
    folder: str
    snapshot_ms: int = SNAPSHOT_MS
    specs: Sequence[TableSpec] = TABLES

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def log_path(self, spec: TableSpec) -> str:
        return self.path(_LOG_TABLES.get(spec.name, f"{spec.name}_log"))

    def snapshot(self, spec: TableSpec) -> DataFrame:
        return tables.read_table(
            self.spark, self.path(f"shop_{spec.name}"), spec.row_schema
        )

    def replica(self, spec: TableSpec) -> DataFrame:
        return tables.read_table(
            self.spark, self.path(f"replica_{spec.name}"), spec.row_schema
        )

    def log(self, spec: TableSpec) -> DataFrame:
        return tables.read_table(self.spark, self.log_path(spec), spec.log_schema)

    def log_stream(self, spec: TableSpec) -> DataFrame:
        return tables.stream_table(self.spark, self.log_path(spec), spec.log_schema)

    def history(self, spec: TableSpec) -> TableHistory:
        return TableHistory(spec, self.snapshot(spec), self.log(spec), self.snapshot_ms)

    def histories(self) -> list[TableHistory]:
        return [self.history(spec) for spec in self.specs]

    def live_history(self, spec: TableSpec) -> TableHistory:
        """Return the snapshot with a streaming change log."""
        return TableHistory(
            spec, self.snapshot(spec), self.log_stream(spec), self.snapshot_ms
        )

    def backfill(self, spec: TableSpec) -> TableHistory:
        """Return the snapshot with the log columns a mirror needs, replayed in micro-batches."""
        read_schema = StructType(
            [spec.log_schema[n] for n in ("lsn", "op", "capture_ms", *spec.names)]
        )
        path = self.log_path(spec)
        log_df = tables.replay_in_batches(
            self.spark, path, read_schema, "capture_ms", BACKFILL_BATCHES
        )
        return TableHistory(spec, self.snapshot(spec), log_df, self.snapshot_ms)

    def current(self, spec: TableSpec) -> DataFrame:
        return current_rows(self.history(spec)).drop("last_lsn")

    def dump(self, spec: TableSpec) -> TableDump:
        path = self.path(f"staged_{spec.name}")
        return TableDump(
            spec,
            tables.read_dump(
                self.spark, path, spec, _OMITTED_DUMP_COLUMNS.get(spec.name)
            ),
        )

    def dumps(self) -> dict[str, TableDump]:
        return {spec.name: self.dump(spec) for spec in self.specs}

    def requests(self) -> DataFrame:
        return tables.read_table(
            self.spark, self.path("customer_requests"), tables.REQUEST_SCHEMA
        )

    def feed(self, spread: bool = True) -> DataFrame:
        """Read the raw records, by default repartitioned across all cores as most jobs parse them."""
        return self._feed(tables.read_table, spread)

    def feed_stream(self, spread: bool = True) -> DataFrame:
        return self._feed(tables.stream_table, spread)

    def _feed(self, reader: Callable[..., DataFrame], spread: bool) -> DataFrame:
        path = self.path("change_feed")
        records_df = reader(self.spark, path, tables.FEED_SCHEMA)
        return (
            tables.repartition_for_parallelism(records_df, path, "record_id")
            if spread
            else records_df
        )
