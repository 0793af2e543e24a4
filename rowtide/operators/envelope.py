"""Conversion between typed changes and JSON change events.

Encoding and decoding require no shuffle and support streaming DataFrames.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when, xxhash64

from rowtide.functions.codec import decode, encode_image, json_with_nulls
from rowtide.model import DELETE, TableSpec, old
from rowtide.operators.events import event_sort_keys, image_struct, extract_table_events
from rowtide.operators.frames import with_pushdown_barrier, union_all
from rowtide.operators.state import get_latest_per_key
from rowtide.settings import Settings


def after_image(spec: TableSpec) -> Column:
    """Return the row after the change, or null for a delete."""
    return when(col("op") != DELETE, encode_image(spec))


def before_image(spec: TableSpec) -> Column:
    """Return the previous row if the source sent it, else only the key for a delete, else null."""

    def get_old_value(name: str) -> Column:
        return col(name) if name in spec.keys else when(col("has_old"), col(old(name)))

    return when(
        col("has_old") | (col("op") == DELETE), encode_image(spec, get_old_value)
    )


def content_hash(spec: TableSpec) -> Column:
    """Hash a change to distinguish duplicates from different changes with the same key and LSN."""
    # xxhash64 skips nulls, so include null flags to capture which column each value is in.
    return xxhash64("op", *spec.value_names, *map(isnull, spec.value_names))


def encode_events(
    changes: DataFrame,
    spec: TableSpec,
    database: str = Settings.database,
    snapshot: bool = False,
) -> DataFrame:
    """Serialize change-log rows to a JSON ``body``, alongside their identifying columns."""
    source = struct(
        lit(database).alias("db"),
        lit(spec.schema).alias("schema"),
        lit(spec.name).alias("table"),
        "lsn",
        col("tx_id").alias("txId"),
        "ts_ms",
        lit(str(snapshot).lower()).alias("snapshot"),
    )
    event = struct(
        before_image(spec).alias("before"),
        after_image(spec).alias("after"),
        source.alias("source"),
        "op",
        col("capture_ms").alias("ts_ms"),
        lit(None).cast("string").alias("transaction"),
    )
    return changes.select(
        lit(spec.name).alias("table_name"),
        _numeric_id(spec),
        "lsn",
        "op",
        json_with_nulls(event).alias("body"),
    )


def multiplex(changes: Iterable[tuple[TableSpec, DataFrame]]) -> DataFrame:
    """Union changes from different tables into a common schema, with row images as JSON strings."""
    return union_all(
        df.select(
            lit(spec.name).alias("table_name"),
            _numeric_id(spec),
            "op",
            "lsn",
            json_with_nulls(before_image(spec)).alias("before_json"),
            json_with_nulls(after_image(spec)).alias("after_json"),
        )
        for spec, df in changes
    )


def with_typed_image(
    events: DataFrame, spec: TableSpec, image: str = "after"
) -> DataFrame:
    """Add typed value columns from the ``after`` image, or from ``before`` with an ``old_`` prefix.

    A field that cannot be decoded to its column type becomes null without affecting the others.
    """
    parsed = with_pushdown_barrier(events, _image=image_struct(image, spec.value_names))
    typed_columns = {
        column.name if image == "after" else old(column.name): decode(
            col("_image")[column.name], column.type
        )
        for column in spec.values
    }
    return parsed.withColumns(typed_columns).drop("_image")


def typed_changes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Extract one table's events from a multi-table feed and decode both images to typed columns."""
    typed_events = with_typed_image(
        with_typed_image(extract_table_events(records, spec), spec), spec, "before"
    )
    header_cols = ["record_id", *spec.keys, "op", "lsn", "ts_ms"]
    return typed_events.select(
        *header_cols, *spec.value_names, *map(old, spec.value_names)
    )


def rebuild_from_events(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Rebuild a table's current state from typed events that include its snapshot reads."""
    tie_breakers = ["record_id"] if "record_id" in changes.columns else []
    latest_changes = get_latest_per_key(
        changes, spec.keys, *event_sort_keys(), *tie_breakers
    )
    return latest_changes.where(col("op") != DELETE).select(spec.names)


def rebuild_from_feed(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Rebuild a table's current state from a raw feed that includes its snapshot reads."""
    typed_events = with_typed_image(extract_table_events(records, spec), spec)
    header_cols = ["record_id", "lsn", "op", *spec.keys]
    return rebuild_from_events(
        typed_events.select(*header_cols, *spec.value_names), spec
    )


def _numeric_id(spec: TableSpec) -> Column:
    """Return a single integer key as ``id``, else null. Other keys appear only in the row images."""
    key = col(spec.sole_key) if spec.has_integer_key else lit(None)
    return key.cast("bigint").alias("id")
