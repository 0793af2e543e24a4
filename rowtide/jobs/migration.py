"""Store a table's events across a schema migration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from rowtide.functions.codec import decode
from rowtide.lake import Lake
from rowtide.lake.upkeep import evolve_schema
from rowtide.model import DELETE, TableSpec
from rowtide.operators.events import image_struct, extract_table_events
from rowtide.operators.frames import with_pushdown_barrier, unpack_struct
from rowtide.session import materialize


def store_across_migration(
    records: DataFrame,
    old_spec: TableSpec,
    new_spec: TableSpec,
    migrated_ms: int,
    lake: Lake,
) -> None:
    """Store the after images of a table's events, each with the schema in effect at commit time.

    Events committed before ``migrated_ms`` are stored using ``old_spec``. The schema then evolves
    to ``new_spec`` without rewriting any files, and the remaining events are appended. A rerun
    skips completed steps.
    """
    is_post_migration = col("ts_ms") >= migrated_ms

    def decode_row(spec: TableSpec) -> Column:
        values = [
            decode(col("row")[c.name], c.type).alias(c.name) for c in spec.columns
        ]
        return struct("record_id", "lsn", "op", "ts_ms", *values)

    events = extract_table_events(records, old_spec).where(col("op") != DELETE)
    column_names = sorted({*old_spec.names, *new_spec.names})
    parsed = materialize(
        with_pushdown_barrier(events, row=image_struct("after", column_names)).select(
            when(~is_post_migration, decode_row(old_spec)).alias("earlier"),
            when(is_post_migration, decode_row(new_spec)).alias("later"),
        )
    )

    def append_once(period: str) -> None:
        step_key = f"{old_spec.name} {period} than {migrated_ms}"
        with lake.transaction() as tx:
            if step_key not in tx.notes:
                tx.append(old_spec.name, unpack_struct(parsed, period))
                tx.notes[step_key] = "stored"

    append_once("earlier")
    evolve_schema(lake, old_spec.name, unpack_struct(parsed, "later").schema)
    append_once("later")
