"""Kafka-backed and folder-backed topics.

Both accept records with ``record_key`` and ``body``. A folder topic also stores any extra columns,
so consumers can filter on them without parsing the body.
"""

from __future__ import annotations

import uuid
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftleft, unix_micros, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from rowtide.functions.times import from_micros
from rowtide.session import parallelism
from rowtide.sources.files import HadoopPath
from rowtide.sources.tables import FEED_SCHEMA, stream_table

RECORD_SCHEMA = "topic string, record_key string, body string"
KAFKA_SCHEME, LINES_PREFIX = "kafka://", "lines:"
BATCH_RECORDS_PER_TASK = 250_000

_SINK_METADATA_DIR = "_spark_metadata"
# Binds a topic to its writer's checkpoint: both store the same token in a file with this name.
_BINDING_MARKER = "_bond"
# Distinguishes batch-published topics from files landed by other tools without success markers.
_BATCH_PUBLISH_MARKER = "_published_in_batches"


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, with exactly-once delivery and atomically visible batches.

    It is written either by a single stream through Spark's file sink, or by any number of
    producers publishing named batches. ``further_columns`` extends the feed schema on read.
    """

    name: str
    path: str
    further_columns: tuple[str, ...] = ()

    def stream_writer(self, records: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a stream writer, binding this topic to a single stream's checkpoint.

        The file sink skips batch IDs already in its log, even if another stream wrote them.
        """
        topic_dir, checkpoint_dir = (
            HadoopPath(records.sparkSession, path) for path in (self.path, checkpoint)
        )
        if not (topic_dir / _SINK_METADATA_DIR).exists() and topic_dir.children():
            raise ValueError(
                f"a file sink would hide what is already published in {self.path}"
            )
        topic_marker = topic_dir / _BINDING_MARKER
        checkpoint_marker = checkpoint_dir / _BINDING_MARKER
        if not any(
            path.exists()
            for path in (
                topic_marker,
                topic_dir / _SINK_METADATA_DIR,
                checkpoint_dir / "offsets",
            )
        ):
            if not checkpoint_marker.exists():
                checkpoint_marker.create_text(uuid.uuid4().hex)
            topic_marker.create_text(checkpoint_marker.read_text())
        if not (
            topic_marker.exists()
            and checkpoint_marker.exists()
            and topic_marker.read_text() == checkpoint_marker.read_text()
        ):
            raise ValueError(
                f"{checkpoint} is not the state folder of the topic in {self.path}"
            )
        writer = _with_topic_and_key(records, self.name).writeStream
        return writer.format("parquet").option("path", self.path)

    def create(self, spark: SparkSession) -> None:
        """Initialize the topic for batch publishing so consumers can start before the first batch."""
        topic_dir = HadoopPath(spark, self.path)
        if (topic_dir / _SINK_METADATA_DIR).exists():
            raise ValueError(
                f"{self.path} belongs to a file sink, which would hide other batches"
            )
        with suppress(FileExistsError):
            (topic_dir / _BATCH_PUBLISH_MARKER).make_folder()

    def publish(
        self, records: DataFrame, batch_name: str, max_records_per_file: int = 0
    ) -> None:
        """Write a named batch idempotently, skipping it if it is already complete."""
        self.create(records.sparkSession)
        batch_dir = HadoopPath(records.sparkSession, f"{self.path}/{batch_name}")
        writer = _with_topic_and_key(records, self.name).write
        if not batch_dir.is_complete():
            with batch_dir.completing():
                writer.option("maxRecordsPerFile", max_records_per_file).parquet(
                    batch_dir.path
                )

    def publish_compacted(self, records: DataFrame) -> None:
        """Publish compacted records. The topic must be empty, as it cannot drop older records."""
        if HadoopPath(records.sparkSession, self.path).complete_children():
            raise FileExistsError(
                f"{self.path} already holds records; compact into a new topic"
            )
        self.publish(records, "compacted")

    def read(self, spark: SparkSession, schema: str = RECORD_SCHEMA) -> DataFrame:
        """Read the records from all complete batches."""
        topic_dir = HadoopPath(spark, self.path)
        reader = spark.read.schema(schema)
        if not (topic_dir / _BATCH_PUBLISH_MARKER).exists():
            return reader.parquet(self.path, recursiveFileLookup=True)
        return reader.parquet(
            *(f"{self.path}/{batch}" for batch in topic_dir.complete_children())
        )

    def feed(self, spark: SparkSession) -> DataFrame:
        """Read all records using the feed schema."""
        return self._positioned(self.read(spark, self._feed_schema))

    def feed_stream(
        self, spark: SparkSession, batch_records: int | None = None
    ) -> DataFrame:
        """Stream the feed, limiting batches by bytes or to as many files as fit ``batch_records``."""
        if incomplete_batches := self._unfinished(spark):
            raise ValueError(
                f"let the publisher finish {incomplete_batches} in {self.path} first"
            )
        files_per_batch = None
        if batch_records and self.read(spark).inputFiles():
            row_counts = self.read(spark).groupBy("_metadata.file_path").count()
            if not (
                files_per_batch := batch_records
                // (row_counts.agg(F.max("count")).first()[0] or 1)
            ):
                raise ValueError(
                    f"{self.path} has files of more than {batch_records} records"
                )
        return self._positioned(
            stream_table(spark, self.path, self._feed_schema, files_per_batch, True)
        )

    @property
    def _feed_schema(self) -> str:
        return ", ".join([FEED_SCHEMA, *self.further_columns])

    def _unfinished(self, spark: SparkSession) -> list[str]:
        """Return the names of batches that have visible files but no success marker."""
        topic_dir = HadoopPath(spark, self.path)
        if not (topic_dir / _BATCH_PUBLISH_MARKER).exists():
            return []
        incomplete_batches = set(topic_dir.children()) - set(
            topic_dir.complete_children()
        )
        return sorted(
            batch for batch in incomplete_batches if (topic_dir / batch).children()
        )

    @staticmethod
    def _positioned(records: DataFrame) -> DataFrame:
        """Fill null position columns from file metadata, treating each file as a shard."""
        file = col("_metadata.file_path")
        row_index = col("_metadata.row_index")
        defaults = {
            "record_id": xxhash64(file).bitwiseXOR(row_index),
            "shard": F.hash(file),
            "shard_offset": row_index,
            "landed_at": _file_modification_time(),
        }
        return records.withColumns(
            {name: coalesce(name, defaults[name]) for name in defaults}
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    The connector is not transactional, so task retries can produce duplicates. Consumers that
    need exactly-once semantics should read through :mod:`rowtide.streaming.delivery`.
    """

    name: str
    servers: str

    @property
    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.enable.idempotence": "true",
            "kafka.acks": "all",
        }

    @property
    def consumer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.isolation.level": "read_committed",
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }

    def create(self, spark: SparkSession) -> None:
        """Do nothing; topic creation is left to the brokers."""

    def stream_writer(self, records: DataFrame, checkpoint: str) -> DataStreamWriter:
        writer = self.to_kafka(records).writeStream
        return writer.format("kafka").options(**self.producer_options)

    def publish(
        self, records: DataFrame, batch_name: str, max_records_per_file: int = 0
    ) -> None:
        """Publish a batch. Kafka does not track batch names, so the caller must avoid resending."""
        self.to_kafka(records).write.format("kafka").options(
            **self.producer_options
        ).save()

    def publish_compacted(self, records: DataFrame) -> None:
        """Publish compacted records, each superseding earlier records with the same key."""
        self.publish(records, "compacted")

    def feed(self, spark: SparkSession) -> DataFrame:
        """Read all records using the feed schema."""
        return self.to_feed(
            spark.read.format("kafka").options(**self.consumer_options).load()
        )

    def feed_stream(
        self, spark: SparkSession, batch_records: int | None = None
    ) -> DataFrame:
        """Stream the feed, capping records per micro-batch so that a large backlog is split up."""
        max_offsets = batch_records or BATCH_RECORDS_PER_TASK * parallelism(spark)
        reader = spark.readStream.format("kafka").options(**self.consumer_options)
        return self.to_feed(reader.options(maxOffsetsPerTrigger=max_offsets).load())

    def to_kafka(self, records: DataFrame) -> DataFrame:
        """Map records to the columns that the Kafka sink expects."""
        return _with_topic_and_key(records, self.name).select(
            "topic", col("record_key").alias("key"), col("body").alias("value")
        )

    @staticmethod
    def to_feed(messages: DataFrame) -> DataFrame:
        """Map Kafka messages to the feed schema, deriving the record ID from partition and offset."""
        return messages.select(
            (shiftleft("offset", 16) + col("partition")).alias("record_id"),
            "topic",
            col("partition").alias("shard"),
            col("offset").alias("shard_offset"),
            from_micros(unix_micros("timestamp")).alias("landed_at"),
            col("key").cast("string").alias("record_key"),
            col("value").cast("string").alias("body"),
        )


@dataclass(frozen=True)
class LineFeed:
    """A folder of text files written by an external tool, with one event per line.

    Spark does not expose line numbers, so each file is a shard without offsets, and identical
    lines in a file share a record ID.
    """

    name: str
    path: str

    def feed(self, spark: SparkSession) -> DataFrame:
        """Read all lines using the feed schema."""
        return self._to_feed(spark.read.text(self.path, recursiveFileLookup=True))

    def feed_stream(self, spark: SparkSession) -> DataFrame:
        lines = stream_table(
            spark, self.path, "value string", nested=True, file_format="text"
        )
        return self._to_feed(lines)

    def _to_feed(self, lines: DataFrame) -> DataFrame:
        return lines.select(
            xxhash64("_metadata.file_path", "value").alias("record_id"),
            lit(self.name).alias("topic"),
            F.hash("_metadata.file_path").alias("shard"),
            lit(0).cast("bigint").alias("shard_offset"),
            _file_modification_time().alias("landed_at"),
            lit(None).cast("string").alias("record_key"),
            col("value").alias("body"),
        )


Topic = FolderTopic | KafkaTopic


def open_topic(address: str, name: str) -> Topic:
    """Return a Kafka topic for ``kafka://<brokers>[/<name>]``, or a folder topic otherwise."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(name, address)
    brokers, _, name_override = address.removeprefix(KAFKA_SCHEME).partition("/")
    return KafkaTopic(name_override or name, brokers)


def open_feed(address: str, name: str) -> Topic | LineFeed:
    """Return a :class:`LineFeed` for ``lines:<path>``, or delegate to :func:`open_topic`."""
    if address.startswith(LINES_PREFIX):
        return LineFeed(name, address.removeprefix(LINES_PREFIX))
    return open_topic(address, name)


def _file_modification_time() -> Column:
    return from_micros(unix_micros("_metadata.file_modification_time"))


def _with_topic_and_key(records: DataFrame, topic: str) -> DataFrame:
    """Set the ``topic`` column, and add a null ``record_key`` column if it is missing."""
    key = (
        col("record_key")
        if "record_key" in records.columns
        else lit(None).cast("string")
    )
    return records.withColumns({"topic": lit(topic), "record_key": key})
