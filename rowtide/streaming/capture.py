"""CDC job that snapshots tables, streams their change logs and publishes each change as JSON."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.names import is_allowed
from rowtide.lake import Lake, Transaction
from rowtide.lake.dedup import append_changes, filter_new_changes
from rowtide.lake.outbox import is_sent, mark_sent, send_once
from rowtide.model import TableHistory, TableSpec, snapshot_to_changes
from rowtide.operators.envelope import content_hash, encode_events
from rowtide.session import map_concurrently, parallelism, run_concurrently
from rowtide.settings import Settings
from rowtide.sources.pieces import split_into_stable_chunks
from rowtide.sources.topics import Topic
from rowtide.streaming.runner import BATCH_NAME, write_transactional_batches

# Default number of rows per task slot in a snapshot chunk.
CHUNK_ROWS_PER_TASK = 1_000_000

_PUBLISHED = "published"
_WHOLE_SNAPSHOT = "snapshot"


def capture(
    tables: Sequence[TableHistory],
    topic: Topic,
    state_folder: str,
    settings: Settings = Settings(),
    continuous: bool = False,
    piece_rows: int | None = None,
) -> list[StreamingQuery]:
    """Publish allowed tables to one topic as unkeyed records: snapshot, then deduplicated changes.

    Each table has its own query and its own state under ``state_folder``. Snapshots are published
    in chunks, so a restart resends only the in-progress chunk. A newly added table starts with
    its own snapshot while the others resume. Late-arriving changes are never dropped.

    Only the key, LSN and content hash of each published change are stored, for deduplication.
    A retried batch has the same name and rows, so it is published only once.
    """
    spark = tables[0].spark

    def capture_table(table: TableHistory) -> StreamingQuery | None:
        spec = table.spec
        lake = open_publish_state(table, state_folder)
        table_name = f"{spec.schema}.{spec.name}"
        dedup_keys = ["_key", "lsn", "_content"]

        def process_batch(tx: Transaction, batch: DataFrame) -> None:
            dedup_columns = {"_key": struct(spec.keys), "_content": content_hash(spec)}
            new_changes = tx.stage(
                filter_new_changes(
                    tx, _PUBLISHED, batch.withColumns(dedup_columns), dedup_keys
                )
            )
            events = encode_events(new_changes, spec, settings.database)
            run_concurrently(
                spark,
                lambda: send_once(
                    events, topic, f"changes-{table_name}-{tx.notes[BATCH_NAME]}", lake
                ),
                lambda: append_changes(tx, _PUBLISHED, new_changes.select(dedup_keys)),
            )

        if table.snapshot is not None and not is_sent(_WHOLE_SNAPSHOT, lake):
            for chunk_name, events in iter_snapshot_chunks(
                table, lake, piece_rows, settings.database
            ):
                send_once(events, topic, chunk_name, lake)
            mark_sent(_WHOLE_SNAPSHOT, lake)
        if table.log is None:
            return None
        return write_transactional_batches(
            table.log, lake, f"the capture of {table_name}", process_batch, continuous
        )

    allowed_specs = filter_allowed_tables(
        spark, [table.spec for table in tables], settings
    )
    topic.create(spark)
    queries = map_concurrently(
        spark, capture_table, [table for table in tables if table.spec in allowed_specs]
    )
    return [query for query in queries if query]


def open_publish_state(table: TableHistory, state_folder: str) -> Lake:
    """Open the lake that tracks a table's publishing progress."""
    return Lake(table.spark, f"{state_folder}/{table.spec.schema}.{table.spec.name}")


def iter_snapshot_chunks(
    table: TableHistory,
    state: Lake,
    max_rows: int | None,
    database: str = Settings.database,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the name and read events of each snapshot chunk. Chunks are stable across restarts."""
    spec = table.spec
    max_rows = max_rows or CHUNK_ROWS_PER_TASK * parallelism(table.spark)
    chunks = split_into_stable_chunks(
        table.snapshot, max_rows, state.root / "_snapshot"
    )
    for chunk_index, chunk in enumerate(chunks):
        changes = snapshot_to_changes(chunk, spec, table.snapshot_ms)
        chunk_name = f"snapshot-{spec.schema}.{spec.name}-{chunk_index}"
        yield chunk_name, encode_events(changes, spec, database, snapshot=True)


def filter_allowed_tables(
    spark: SparkSession, specs: Sequence[TableSpec], settings: Settings
) -> list[TableSpec]:
    """Return the allowlisted table specs. Matching runs in Spark for consistency with the relay."""
    predicates = [
        is_allowed(lit(spec.schema), lit(spec.name), settings.schemas, settings.tables)
        for spec in specs
    ]
    matches = spark.sql("VALUES (0)").select(predicates).first()
    if not any(matches):
        raise ValueError(
            f"no table matches {settings.schemas!r} and {settings.tables!r}"
        )
    return [spec for spec, is_match in zip(specs, matches) if is_match]
