"""Route invalid records to a dead-letter output and replay the recoverable ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from rowtide.lake import Lake
from rowtide.lake.merge import upsert
from rowtide.lake.outbox import Outbox
from rowtide.model import TableSpec
from rowtide.operators.events import (
    EVENT_KEY_COLUMNS,
    with_event_key,
    is_event,
    parse_records,
)
from rowtide.operators.frames import unpack_struct
from rowtide.operators.screening import recover, validate_records
from rowtide.operators.skew import lookup_join
from rowtide.sources.topics import Topic

RECOVERED, QUARANTINE = "recovered", "quarantine"


def split_dead_letters(
    records: DataFrame, specs: Sequence[TableSpec], output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid records and dead letters to a new directory, then read back and return both.

    The ``route=good`` and ``route=dead`` partitions are written in one pass, so each record lands
    in exactly one. All columns are preserved, and dead letters also get a ``reason`` column.
    """
    route = when(isnull("reason"), "good").otherwise("dead").alias("route")
    routed = validate_records(records, specs).select(*records.columns, "reason", route)
    routed.write.partitionBy("route").parquet(output_dir)
    stored = records.sparkSession.read.schema(routed.schema).parquet(output_dir)
    valid_records = stored.where(col("route") == "good").select(records.columns)
    return valid_records, stored.where(col("route") == "dead").drop("route")


def replay_dead_letters(records: DataFrame, lake: Lake, topic: Topic) -> None:
    """Repair wrapped and double-encoded records, and publish changes not found in valid records.

    The ``recovered`` table lists each repaired record, with ``already_seen`` set if a valid input
    record contains the same change. The ``quarantine`` table holds unrecoverable records. Both
    accumulate across runs. Each change is published once, even if repeated across records or runs.
    """
    outbox = Outbox(lake, topic, EVENT_KEY_COLUMNS)
    event_key = struct(*EVENT_KEY_COLUMNS).alias("change")
    with lake.transaction() as tx:
        # Parse the feed once, keeping only the key for valid events and the full record otherwise.
        parsed = tx.stage(
            with_event_key(parse_records(records)).select(
                when(is_event(), event_key).alias("change"),
                when(~is_event(), struct(records.columns)).alias("record"),
            )
        )
        rejected = unpack_struct(parsed, "record")
        repaired = tx.stage(recover(rejected)).withColumn("change", event_key)
        valid_keys = unpack_struct(parsed, "change").distinct()
        seen_keys = valid_keys.join(
            repaired.select(*EVENT_KEY_COLUMNS).distinct(),
            list(EVENT_KEY_COLUMNS),
            "left_semi",
        )
        joined = lookup_join(
            repaired, seen_keys.select(event_key, lit(True).alias("seen")), "change"
        )
        flagged = joined.withColumn("already_seen", isnotnull("seen")).drop(
            "change", "seen"
        )
        stored = upsert(tx, RECOVERED, flagged, ["record_id"])
        upsert(
            tx,
            QUARANTINE,
            rejected.join(repaired, "record_id", "left_anti"),
            ["record_id"],
        )
        outbox.accept(
            tx, stored.where(~col("already_seen")).select(*EVENT_KEY_COLUMNS, "body")
        )
    outbox.flush()
