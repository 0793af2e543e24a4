"""Forward raw records unchanged. These jobs are stateless, never shuffle and keep late records."""

from collections.abc import Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.logic import any_of
from rowtide.functions.times import event_time
from rowtide.model import DELETE, TableSpec
from rowtide.operators.events import (
    filter_allowed_records,
    is_of,
    may_contain_json_string,
    parse_records,
    with_header,
)
from rowtide.settings import Settings
from rowtide.sources.topics import Topic
from rowtide.streaming.runner import append_to_folder, start

# Observation name for the relay's per-batch output metrics.
RELAY_METRICS = "relayed"


def relay_stream(
    records: DataFrame, settings: Settings = Settings(), lateness: str = "1 millisecond"
) -> DataFrame:
    """Return records from allowed tables, watermarked on ``event_time`` for downstream consumers.

    The default lateness assumes that event time never decreases. It is not zero, because Spark
    would then also treat an event as late when its timestamp equals the maximum seen so far.
    """
    allowed = with_header(
        filter_allowed_records(records, settings.schemas, settings.tables), "ts_ms"
    )
    event_ms = col("ts_ms")
    timestamped = allowed.select(
        "record_id",
        "body",
        event_ms.alias("event_ms"),
        event_time(event_ms).alias("event_time"),
    )
    return timestamped.withWatermark("event_time", lateness)


def relay(
    records: DataFrame,
    topic: Topic,
    checkpoint: str,
    settings: Settings = Settings(),
    continuous: bool = False,
) -> StreamingQuery:
    """Write records from allowed tables to one topic, byte for byte and without message keys."""
    observed = relay_stream(records, settings).observe(
        RELAY_METRICS,
        count(lit(1)).alias("rows"),
        F.min("event_ms").alias("oldest_event_ms"),
        F.max("event_ms").alias("newest_event_ms"),
    )
    writer = topic.stream_writer(observed.drop("event_time"), checkpoint)
    return start(writer, checkpoint, continuous)


def routes(records: DataFrame, specs: Sequence[TableSpec]) -> dict[str, DataFrame]:
    """Return streams by sink: ``archive`` (all records), each given table and their ``deletes``."""

    def filter_events(tables: Sequence[TableSpec], search_term: str) -> DataFrame:
        parsed = parse_records(records.where(may_contain_json_string(search_term)))
        candidates = with_header(parsed, "schema_name", "table_name", "op")
        return candidates.where(any_of(map(is_of, tables)))

    streams_by_sink = {
        "archive": records,
        **{spec.name: filter_events([spec], spec.name) for spec in specs},
        "deletes": filter_events(specs, DELETE).where(col("op") == DELETE),
    }
    return {
        sink: rows.select(records.columns) for sink, rows in streams_by_sink.items()
    }


def fan_out(
    streams: Mapping[str, DataFrame], base_path: str, continuous: bool = False
) -> list[StreamingQuery]:
    """Write each stream to ``base_path/<sink>`` in a separate query.

    A slow, stopped or omitted sink does not block the others, and catches up when it runs again.
    """
    return [
        append_to_folder(streams[sink], f"{base_path}/{sink}", continuous)
        for sink in streams
    ]


def consumer_group_path(base_path: str, settings: Settings = Settings()) -> str:
    """Return the directory holding a consumer group's output and checkpoint for a topic."""
    return f"{base_path}/topic-{quote(settings.topic, safe='')}/group-{quote(settings.group, safe='')}"


def replay_topic(
    records: DataFrame,
    base_path: str,
    settings: Settings = Settings(),
    continuous: bool = False,
) -> StreamingQuery:
    """Deliver one topic to a consumer group: in full on the first run, then incrementally."""
    topic_records = records.where(col("topic") == settings.topic)
    return append_to_folder(
        topic_records, consumer_group_path(base_path, settings), continuous
    )


def load_new_files(rows: DataFrame, target_path: str, run_id: int) -> StreamingQuery:
    """Run one incremental load, appending rows not yet committed and tagging them with ``load_run``.

    Files written by an interrupted attempt are never listed as committed, so readers do not
    see them.
    """
    return append_to_folder(rows.withColumn("load_run", lit(run_id)), target_path)
