"""Parse raw JSON change events without a schema.

Every function takes records with a ``body`` column, preserves their other columns, and, unless it
aggregates, supports both batch and streaming DataFrames. A body parses if it starts with a strict
JSON value that has no duplicate member names. Malformed bodies never fail the job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    current_timestamp,
    explode,
    get_json_object,
    inline,
    isnotnull,
    lit,
    map_keys,
    rtrim,
    struct,
    to_json,
    try_parse_json,
    unix_millis,
    when,
)

from rowtide.functions import json_text
from rowtide.functions import json_values as js
from rowtide.functions.codec import decode
from rowtide.functions.logic import all_of
from rowtide.functions.names import is_allowed
from rowtide.model import DELETE, OPERATIONS, READ, TableSpec
from rowtide.operators.frames import with_pushdown_barrier
from rowtide.operators.state import get_latest_per_key

_IMAGE_SIDES = ("before", "after")

# Maps each header column to its JSON path and an extractor for the expected type.
_HEADER_FIELDS = {
    "schema_name": ("$.source.schema", js.as_text),
    "table_name": ("$.source.table", js.as_text),
    "op": ("$.op", js.as_text),
    "lsn": ("$.source.lsn", js.as_integer),
    "tx_id": ("$.source.txId", js.as_integer),
    "ts_ms": ("$.source.ts_ms", js.as_integer),
    "capture_ms": ("$.ts_ms", js.as_integer),
}
HEADER_COLUMNS = tuple(_HEADER_FIELDS)

# Unique key of a change event. Snapshots, bulk inserts and key changes share an LSN.
EVENT_KEY_COLUMNS = ("schema_name", "table_name", "id", "lsn", "op")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the body into an ``event`` variant column, which is null if parsing fails."""
    return with_pushdown_barrier(records, event=try_parse_json("body"))


def with_header(parsed: DataFrame, *names: str) -> DataFrame:
    """Add the named header columns (all by default); missing or mistyped values become null."""
    selected_fields = {name: _HEADER_FIELDS[name] for name in names or _HEADER_FIELDS}
    columns = {
        name: extract(col("event"), path)
        for name, (path, extract) in selected_fields.items()
    }
    return with_pushdown_barrier(parsed, **columns)


def scan_headers(records: DataFrame) -> DataFrame:
    """Return each record's header columns and whether its body parsed."""
    is_parsed = isnotnull("event").alias("parsed")
    return with_header(parse_records(records)).select(
        "record_id", is_parsed, *HEADER_COLUMNS
    )


def filter_allowed_records(
    records: DataFrame, schema_patterns: str, table_patterns: str = "(?s).*"
) -> DataFrame:
    """Parse records and filter them by the schema and table allowlists, with no other validation."""
    parsed = with_header(parse_records(records), "schema_name", "table_name")
    return parsed.where(
        is_allowed(
            col("schema_name"), col("table_name"), schema_patterns, table_patterns
        )
    )


def get_image(side: str) -> Column:
    """Return a parsed record's ``before`` or ``after`` member, regardless of its JSON type."""
    return js.get_value(col("event"), f"$.{side}")


def image_struct(side: str, field_names: Sequence[str]) -> Column:
    """Return the named fields of a row image as a struct, or null if it is not an object."""
    return js.members(col("event"), field_names, f"$.{side}")


def changed_row_struct(field_names: Sequence[str]) -> Column:
    """Return the changed row's fields, from ``before`` for a delete and ``after`` otherwise."""
    before, after = (image_struct(side, field_names) for side in _IMAGE_SIDES)
    return when(col("op") == DELETE, before).otherwise(after)


def has_valid_operation() -> Column:
    return coalesce(col("op").isin(*OPERATIONS), lit(False))


def has_source() -> Column:
    has_table = isnotnull("schema_name") & isnotnull("table_name")
    return has_table & isnotnull("lsn") & isnotnull("ts_ms")


def is_event() -> Column:
    """Check whether a row from :func:`with_event_key` is a valid change event; never null."""
    return has_valid_operation() & has_source() & isnotnull("id")


def is_of(spec: TableSpec) -> Column:
    return (col("schema_name") == spec.schema) & (col("table_name") == spec.name)


def with_event_key(parsed: DataFrame, key: str = "id") -> DataFrame:
    """Add :data:`EVENT_KEY_COLUMNS` and ``ts_ms``; ``id`` is the changed row's integer ``key``."""
    header_df = with_header(parsed, "schema_name", "table_name", "op", "lsn", "ts_ms")
    before_id, after_id = (
        js.as_integer(col("event"), f"$.{side}['{key}']") for side in _IMAGE_SIDES
    )
    return with_pushdown_barrier(
        header_df, id=when(col("op") == DELETE, before_id).otherwise(after_id)
    )


def extract_change_events(records: DataFrame, key: str = "id") -> DataFrame:
    """Parse records and return the valid change events for all tables."""
    return with_event_key(parse_records(records), key).where(is_event())


def may_contain_json_string(text: str) -> Column:
    """Build a cheap prefilter for a JSON string, to avoid parsing most bodies.

    There are no false negatives: a matching body contains either the literal string or an escape.
    """
    return col("body").contains(f'"{text}"') | col("body").contains("\\")


def extract_row_key(spec: TableSpec) -> Column:
    """Decode the changed row's primary key into a typed struct; null unless every field decodes."""
    row = changed_row_struct(spec.keys)
    key_columns = [
        decode(row[name], spec.column(name).type).alias(name) for name in spec.keys
    ]
    return when(
        all_of(column.isNotNull() for column in key_columns), struct(key_columns)
    )


def extract_table_events(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one table's change events with its key columns. Schema and name must match exactly."""
    candidates = records.where(may_contain_json_string(spec.name))
    if spec.has_integer_key:
        table_events = extract_change_events(candidates, spec.sole_key).where(
            is_of(spec)
        )
        return table_events.withColumnRenamed("id", spec.sole_key)
    header_df = with_header(
        parse_records(candidates), "schema_name", "table_name", "op", "lsn", "ts_ms"
    )
    valid_events = header_df.where(is_of(spec) & has_valid_operation() & has_source())
    table_events = with_pushdown_barrier(valid_events, _key=extract_row_key(spec))
    keyed_events = table_events.where(isnotnull("_key"))
    return keyed_events.withColumns(
        {name: col("_key")[name] for name in spec.keys}
    ).drop("_key")


def event_sort_keys() -> list[Column]:
    """Return the sort keys that order a single row's events.

    Snapshot reads sort first, because a snapshot's LSN can exceed those of changes made while it
    was running. At the same LSN, a delete precedes a create.
    """
    return [col("op") != READ, col("lsn"), col("op") != DELETE]


def get_latest_event_per_row(records: DataFrame) -> DataFrame:
    """Return each row's latest event, keyed by ``schema.table:id``; a null body is a tombstone."""
    key = concat(
        "schema_name", lit("."), "table_name", lit(":"), col("id").cast("string")
    )
    body = when(col("op") != DELETE, col("body"))
    keyed_events = extract_change_events(records).select(
        key.alias("record_key"), "record_id", "lsn", "op", body.alias("body")
    )
    return get_latest_per_key(
        keyed_events, ["record_key"], *event_sort_keys(), "record_id"
    )


def compact_body() -> Column:
    """Serialize a parsed record as compact single-line JSON, or the text ``null`` if malformed.

    Nearly all bodies are already compact. Checking for that is faster than serializing the
    variant, and preserves member order.
    """
    body, event = col("body"), col("event")
    return (
        when(event.isNull(), "null")
        .when(get_json_object(body, "$") == body, body)
        .when(
            json_text.may_be_lossy_as_variant(body),
            json_text.extract_leading_value(body),
        )
        .otherwise(to_json(event))
    )


def image_json(side: str) -> Column:
    """Serialize a parsed record's ``before`` or ``after`` as compact JSON; null if missing."""
    body, image = col("body"), get_image(side)
    may_be_lossy = ~js.is_null_or_missing(image) & json_text.may_be_lossy_as_variant(
        body
    )
    return when(may_be_lossy, json_text.extract_member_value(body, side)).otherwise(
        to_json(image)
    )


def classify_json(records: DataFrame) -> DataFrame:
    """Return each body's JSON type, member count and compact serialization."""
    event = col("event")
    return parse_records(records).select(
        "record_id",
        coalesce(js.get_json_type(event), lit("malformed")).alias("json_kind"),
        array_size(map_keys(js.get_all_members(event))).alias("member_count"),
        compact_body().alias("compact_json"),
    )


def with_labels(records: DataFrame) -> DataFrame:
    """Parse records and label them with ``operation`` and ``table_name``, which are never null."""
    return parse_records(records).withColumns(
        {
            "operation": js.to_label(js.get_value(col("event"), "$.op")),
            "table_name": js.to_label(js.get_value(col("event"), "$.source.table")),
        }
    )


def with_simplified_event(records: DataFrame, clock_ms: int | None = None) -> DataFrame:
    """Add a ``simplified`` struct with the operation, table, processing time and row images.

    The struct is null if the body does not parse. Images are JSON text, so a JSON null image is
    preserved, while a missing image becomes SQL null.
    """
    processing_ms = (
        unix_millis(current_timestamp()) if clock_ms is None else lit(clock_ms)
    )
    simplified = struct(
        "operation",
        col("table_name").alias("table"),
        processing_ms.cast("bigint").alias("timestamp"),
        *(image_json(side).alias(side) for side in _IMAGE_SIDES),
    )
    return with_labels(records).withColumn(
        "simplified", when(isnotnull("event"), simplified)
    )


def simplified_event_json() -> Column:
    """Serialize ``simplified`` as a JSON line, omitting missing images; JSON ``null`` if null."""
    event = col("simplified")
    metadata_json = to_json(event.dropFields(*_IMAGE_SIDES))
    image_members = (concat(lit(f'"{side}":'), event[side]) for side in _IMAGE_SIDES)
    members = concat_ws(",", rtrim(metadata_json, lit("}")), *image_members)
    return when(event.isNull(), "null").otherwise(concat(members, lit("}")))


def extract_images(records: DataFrame, side: str) -> DataFrame:
    """Return each record's ``before`` or ``after`` member as JSON, or null if it is missing."""
    return parse_records(records).select(
        "record_id", image_json(side).alias(f"{side}_json")
    )


def explode_image_fields(records: DataFrame) -> DataFrame:
    """Explode images into one row per top-level field, for searching events of unknown schema."""

    def build_image_entry(side: str) -> Column:
        fields = js.get_all_members(col("event"), f"$.{side}")
        return struct(lit(side).alias("side"), fields.alias("fields"))

    value = col("value")
    return (
        parse_records(records)
        .select(
            "record_id",
            inline(array([build_image_entry(side) for side in _IMAGE_SIDES])),
        )
        .select("record_id", "side", explode("fields").alias("field_name", "value"))
        .select(
            "record_id",
            "side",
            "field_name",
            js.get_json_type(value).alias("json_kind"),
            js.as_text(value).alias("text_value"),
            js.as_integer(value).alias("integer_value"),
        )
    )
