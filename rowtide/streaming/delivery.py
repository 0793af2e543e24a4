"""Deduplicate an at-least-once feed into lake tables that store each change exactly once."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.codec import encode_image
from rowtide.lake import Lake, Transaction
from rowtide.lake.dedup import insert_new_changes
from rowtide.model import TableSpec
from rowtide.operators.events import (
    EVENT_KEY_COLUMNS,
    has_valid_operation,
    has_source,
    with_event_key,
    is_of,
    extract_row_key,
    parse_records,
)
from rowtide.operators.frames import unpack_struct
from rowtide.operators.screening import validate_records, with_typed_changes
from rowtide.session import map_concurrently
from rowtide.streaming.runner import write_transactional_batches

logger = logging.getLogger(__name__)

EVENTS, QUARANTINE = "events", "quarantine"


def deliver_exactly_once(
    records: DataFrame,
    lake: Lake,
    continuous: bool = False,
    specs: Sequence[TableSpec] = (),
) -> StreamingQuery:
    """Maintain the ``events`` table with one raw body per change, across all source tables.

    Events are deduplicated on parsed fields, regardless of JSON formatting or arrival time. The
    primary key is an integer ``id`` unless overridden by ``specs``, and is stored as JSON in
    ``row_key``. Events with a missing key are dropped and their count is logged as a warning.
    """
    dedup_keys = ["schema_name", "table_name", "row_key", "lsn", "op"]
    row_key = concat(lit('{"id":'), col("id").cast("string"), lit("}"))
    for spec in specs:
        if spec.keys != ["id"] or not spec.has_integer_key:
            key_json = to_json(
                encode_image(spec.only(), extract_row_key(spec).getField)
            )
            custom_key = when(extract_row_key(spec).isNotNull(), key_json)
            row_key = when(is_of(spec), custom_key).otherwise(row_key)

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        missing_key_table = when(isnull("row_key"), col("table_name"))
        observation = Observation()
        metrics = count(missing_key_table).alias("count"), F.min(
            missing_key_table
        ).alias("table")
        observed_batch = batch.observe(observation, *metrics)
        insert_new_changes(
            tx, EVENTS, observed_batch.where(isnotnull("row_key")), dedup_keys
        )
        if observation.get.get("count"):
            logger.warning(
                "%(count)d events lack their key; is %(table)r described?",
                observation.get,
            )

    events = with_event_key(parse_records(records)).where(
        has_valid_operation() & has_source()
    )
    keyed_events = events.select(*EVENT_KEY_COLUMNS, row_key.alias("row_key"), "body")
    return write_transactional_batches(
        keyed_events, lake, "delivered events", process_batch, continuous
    )


def write_change_tables(
    records: DataFrame, specs: Sequence[TableSpec], lake: Lake, continuous: bool = False
) -> StreamingQuery:
    """Maintain one typed change table per source table, routing other records to ``quarantine``.

    A change table has ``lsn``, ``op``, ``tx_id``, ``ts_ms``, ``capture_ms`` and the source
    columns, of which deletes populate only the key. Each batch is parsed once and written to all
    tables in a single commit.
    """

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        def write_changes(spec: TableSpec) -> None:
            insert_new_changes(
                tx, spec.name, changes_by_table[spec.name], [*spec.keys, "lsn", "op"]
            )

        changes_by_table = route_or_quarantine(tx, batch, specs)
        map_concurrently(batch.sparkSession, write_changes, specs)

    return write_transactional_batches(
        records, lake, "change tables", process_batch, continuous
    )


def route_or_quarantine(
    tx: Transaction, batch: DataFrame, specs: Sequence[TableSpec]
) -> dict[str, DataFrame]:
    """Return a batch's typed changes by table name, appending rejected records to ``quarantine``."""
    rejected_record = when(isnotnull("reason"), struct(*batch.columns, "reason")).alias(
        QUARANTINE
    )
    typed_records = with_typed_changes(validate_records(batch, specs), specs)
    routed_records = tx.stage(
        typed_records.select(rejected_record, *(spec.name for spec in specs))
    )
    tx.append(QUARANTINE, unpack_struct(routed_records, QUARANTINE))
    return {spec.name: unpack_struct(routed_records, spec.name) for spec in specs}
