"""Sync every table in a CDC feed to the lake, with schema inference and evolution."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    explode_outer,
    inline,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from rowtide.functions import json_text
from rowtide.functions import json_values as js
from rowtide.functions.codec import decode, conforms_to_type
from rowtide.functions.logic import any_of, first_match
from rowtide.lake import Lake, Transaction
from rowtide.lake.learned import (
    BIGINT,
    BOOLEAN,
    JSON,
    LSN,
    STRING,
    InferredTable,
    get_inferred_tables,
    save_inferred_tables,
    stored_column_name,
)
from rowtide.lake.merge import merge
from rowtide.lake.store import DELETED, SEQUENCE, Version
from rowtide.model import DELETE, ColumnSpec, TableSpec
from rowtide.operators import events
from rowtide.operators.frames import unpack_struct, union_all
from rowtide.operators.state import get_latest_per_key
from rowtide.session import map_concurrently, run_concurrently
from rowtide.streaming.runner import write_transactional_batches

QUARANTINE, MISFITS = "quarantine", "misfits"

_CELL_SCHEMA = (
    "schema_name string, table_name string, id bigint, column_name string, lsn bigint, "
    "column_type string, text_value string, json_value string"
)


def sync_tables(
    records: DataFrame,
    initial_specs: Sequence[TableSpec],
    lake: Lake,
    continuous: bool = False,
) -> StreamingQuery:
    """Sync the current rows of every source table, creating tables and columns as they appear.

    A table's initial schema comes from ``initial_specs`` and defaults to just ``id``. Any other
    field becomes a column once it has a non-null value; see :mod:`rowtide.lake.learned`. Records
    that are not change events go to ``quarantine``. A value that does not match its declared type
    is stored as null and recorded in ``misfits``. Each batch is parsed once and written to all
    tables in a single commit.
    """
    specs_by_table = {(spec.schema, spec.name): spec for spec in initial_specs}

    def get_spec(schema: str, name: str) -> TableSpec:
        default_spec = TableSpec(name, (ColumnSpec("id", LongType()),), schema=schema)
        return specs_by_table.get((schema, name), default_spec)

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        def merge_table(table: InferredTable) -> None:
            spec = get_spec(table.schema, table.name)
            merge(tx, table.stored_name, _get_latest_rows(changes, spec, table), ["id"])

        parsed = tx.stage(_parse_or_reject(batch))
        changes = parsed.where("is_event")
        observed_types, *_ = run_concurrently(
            batch.sparkSession,
            lambda: _collect_observed_types(changes),
            lambda: tx.append(QUARANTINE, unpack_struct(parsed, "rejected")),
            lambda: tx.append(MISFITS, _find_type_mismatches(changes, initial_specs)),
        )
        existing_tables = {
            (table.schema, table.name): table for table in get_inferred_tables(tx)
        }
        tables = [
            existing_tables.get(key, InferredTable(*key, get_spec(*key).names)).learn(
                types
            )
            for key, types in observed_types.items()
        ]
        map_concurrently(batch.sparkSession, merge_table, tables)
        save_inferred_tables(tx, tables)

    return write_transactional_batches(
        records, lake, "evolving tables", process_batch, continuous
    )


def unpivot_inferred_columns(version: Version) -> DataFrame:
    """Unpivot each current row's ``id`` and inferred columns into one schema for all tables."""

    def build_cell(name: str, column_type: str, value: Column) -> Column:
        text = value.cast("string")
        value_cols = when(lit(column_type != JSON), text), when(
            lit(column_type == JSON), text
        )
        return struct(lit(name), LSN, lit(column_type), *value_cols)

    def unpivot_table(table: InferredTable) -> DataFrame:
        inferred = (
            build_cell(name, types[-1], table.value(name))
            for name, types in table.added.items()
        )
        cells = inline(array(build_cell("id", BIGINT, col("id")), *inferred))
        rows = version.read(table.stored_name)
        unpivoted = rows.select(lit(table.schema), lit(table.name), "id", cells)
        return unpivoted.toDF(*empty_df.columns)

    empty_df = version.lake.spark.createDataFrame([], _CELL_SCHEMA).limit(0)
    return union_all([empty_df, *map(unpivot_table, get_inferred_tables(version))])


def _parse_or_reject(records: DataFrame) -> DataFrame:
    """Parse each event's after image into ``members``; keep non-events intact in ``rejected``."""
    after_fields = when(
        col("op") != DELETE, js.get_all_members(col("event"), "$.after")
    )
    return events.with_event_key(events.parse_records(records)).select(
        events.is_event().alias("is_event"),
        "record_id",
        *events.EVENT_KEY_COLUMNS,
        after_fields.alias("members"),
        when(
            json_text.may_be_lossy_as_variant(col("body")), events.image_json("after")
        ).alias("exact"),
        when(~events.is_event(), struct(records.columns)).alias("rejected"),
    )


def _collect_observed_types(
    changes: DataFrame,
) -> dict[tuple[str, str], dict[str, set[str]]]:
    """Collect each field's observed types by schema and table. Only metadata reaches the driver."""
    value = col("value")
    json_type = js.get_json_type(col("value"))
    inferred_type = (
        when(js.is_null_or_missing(value), None)
        .when(json_type.isin(STRING, BOOLEAN), json_type)
        .when((json_type == "number") & js.is_integer(value), BIGINT)
        .otherwise(JSON)
    )
    exploded = changes.select("schema_name", "table_name", explode_outer("members"))
    observed_types = defaultdict(dict)
    for schema, table, field, field_type in (
        exploded.withColumn("value", inferred_type).distinct().collect()
    ):
        types_by_field = observed_types[schema, table]
        if field_type:
            types_by_field.setdefault(field, set()).add(field_type)
    return observed_types


def _get_latest_rows(
    changes: DataFrame, spec: TableSpec, table: InferredTable
) -> DataFrame:
    def decode_inferred_field(field: str, column_type: str) -> Column:
        value = col("members")[field]
        if column_type != JSON:
            return when(
                lit(JSON not in table.added[field]), value.try_cast(column_type)
            )
        lossless_json = json_text.extract_member_value(col("exact"), field)
        return when(
            ~js.is_null_or_missing(value), coalesce(lossless_json, to_json(value))
        )

    sort_keys = [*events.event_sort_keys(), col("record_id")]
    rows = changes.where(events.is_of(spec)).select(
        "id",
        *(decode(col("members")[c.name], c.type).alias(c.name) for c in spec.values),
        *(
            decode_inferred_field(field, column_type).alias(
                stored_column_name(field, column_type)
            )
            for field, column_types in table.added.items()
            for column_type in column_types
        ),
        col("lsn").alias(LSN),
        struct([key.alias(f"rank_{n}") for n, key in enumerate(sort_keys)]).alias(
            SEQUENCE
        ),
        (col("op") == DELETE).alias(DELETED),
    )
    return get_latest_per_key(rows, ["id"], SEQUENCE)


def _find_type_mismatches(changes: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    value = col("value")
    expected_type = first_match(
        (
            events.is_of(spec)
            & (col("key") == c.name)
            & ~conforms_to_type(value, c.type).eqNullSafe(True),
            c.type.simpleString(),
        )
        for spec in specs
        for c in spec.values
    )
    changes_with_spec = changes.where(any_of(map(events.is_of, specs)))
    exploded = changes_with_spec.select(
        "record_id", *events.EVENT_KEY_COLUMNS, explode("members")
    )
    return exploded.where(
        ~js.is_null_or_missing(value) & expected_type.isNotNull()
    ).select(
        "record_id",
        *events.EVENT_KEY_COLUMNS,
        col("key").alias("column_name"),
        expected_type.alias("column_type"),
        to_json(value).alias("json_value"),
    )
