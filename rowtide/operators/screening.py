"""Validate raw change records and recover wrapped or double-encoded events."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    struct,
    try_parse_json,
    when,
)

from rowtide.functions import json_values as js
from rowtide.functions.codec import conforms_to_type, image_conforms_to_schema, restore
from rowtide.functions.json_text import extract_member_value
from rowtide.functions.logic import all_of, any_of, first_match
from rowtide.model import DELETE, ColumnSpec, TableSpec
from rowtide.operators import events
from rowtide.operators.frames import with_pushdown_barrier


def validate_records(records_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Parse records and add a rejection ``reason``, which is null for valid records.

    The reason is the first match among ``malformed``, ``not_object``, ``bad_op``, ``bad_source``,
    ``unknown_table``, ``bad_key`` and ``bad_value``. Extra fields, late arrivals and duplicates
    are not errors.
    """

    def fails_check(check: Callable[[TableSpec], Column]) -> Column:
        passed = any_of(events.is_of(spec) & check(spec) for spec in specs)
        return ~coalesce(passed, lit(False))

    def has_valid_key(spec: TableSpec) -> Column:
        return all_of(
            conforms_to_type(_row(spec)[name], spec.column(name).type)
            for name in spec.keys
        )

    header_fields = ("schema_name", "table_name", "op", "lsn", "ts_ms")
    row_columns = {
        _row_column_name(spec): when(
            events.is_of(spec), events.changed_row_struct(spec.names)
        )
        for spec in specs
    }
    reason = first_match(
        [
            (isnull("event"), "malformed"),
            (isnull("op") & ~js.is_object(col("event")), "not_object"),
            (~events.has_valid_operation(), "bad_op"),
            (~events.has_source(), "bad_source"),
            (~any_of(map(events.is_of, specs)), "unknown_table"),
            (fails_check(has_valid_key), "bad_key"),
            (
                (col("op") != DELETE)
                & fails_check(lambda s: image_conforms_to_schema(_row(s), s)),
                "bad_value",
            ),
        ]
    )
    parsed_df = with_pushdown_barrier(
        events.with_header(events.parse_records(records_df), *header_fields),
        **row_columns,
    )
    return with_pushdown_barrier(parsed_df, reason=reason)


def with_typed_changes(
    validated_df: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Add a struct column per table: the typed change for its valid records, otherwise null."""

    def build_typed_change(spec: TableSpec) -> Column:
        def decode_column(column: ColumnSpec) -> Column:
            decoded = restore(_row(spec)[column.name], column.type)
            # In a delete image, non-key columns may contain only placeholders.
            has_actual_value = lit(column.name in spec.keys) | (col("op") != DELETE)
            return when(has_actual_value, decoded).alias(column.name)

        typed_change = struct(
            "lsn",
            "op",
            "tx_id",
            "ts_ms",
            "capture_ms",
            *map(decode_column, spec.columns),
        )
        return when(isnull("reason") & events.is_of(spec), typed_change)

    with_header_df = events.with_header(validated_df, "tx_id", "capture_ms")
    return with_header_df.withColumns(
        {spec.name: build_typed_change(spec) for spec in specs}
    )


def recover(records_df: DataFrame) -> DataFrame:
    """Extract events nested one level deep in records that are not events themselves.

    Some converters wrap the event in a ``payload`` field (``repair`` is ``unwrapped``), and
    some double-encode it as a JSON string (``decoded``). ``body`` is the inner event's text.
    """
    # Double-encoded events contain escaped quotes, so this prefilter matches both forms.
    candidates_df = events.parse_records(
        records_df.where(events.may_contain_json_string("payload"))
    )
    is_wrapper = js.is_object(col("event"))
    inner_text = js.as_text(col("event"))
    payload = js.get_value(col("event"), "$.payload")
    payload_text = extract_member_value(col("body"), "payload")
    rejected_df = events.with_event_key(candidates_df).where(~events.is_event())
    repaired_df = rejected_df.select(
        "record_id",
        when(is_wrapper, "unwrapped").otherwise("decoded").alias("repair"),
        when(is_wrapper, payload_text).otherwise(inner_text).alias("body"),
        when(is_wrapper, payload).otherwise(try_parse_json(inner_text)).alias("event"),
    )
    recovered_df = events.with_event_key(repaired_df).where(events.is_event())
    return recovered_df.select("record_id", "repair", *events.EVENT_KEY_COLUMNS, "body")


def _row_column_name(spec: TableSpec) -> str:
    return f"_row_of_{spec.name}"


def _row(spec: TableSpec) -> Column:
    """Return the changed-row struct that :func:`validate_records` adds for this table's records."""
    return col(_row_column_name(spec))
