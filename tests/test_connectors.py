"""Test settings, the shared folder, and the Kafka and database connector code that runs locally."""

from datetime import datetime, timezone
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql.streaming import DataStreamReader
from rowtide.operators.state import current_rows
from rowtide.session import (
    CHECKPOINT_DIR_CONF,
    materialize_with_cleanup,
    materialize,
    get_shared_folder,
)
from rowtide.settings import Settings
from rowtide.sources.files import HadoopPath
from rowtide.sources.tables import FEED_SCHEMA
from rowtide.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.support import assert_rows_equal, create_df


def test_settings_precedence_is_arguments_then_environment_then_defaults():
    environment = {
        "KAFKA_TOPIC": "ignored",
        "POSTGRES_SCHEMA": "audit",
        "POSTGRES_TABLES": "",
    }
    settings = Settings.resolve({"topic": "given", "schemas": ""}, environment)
    assert settings == Settings(topic="given", schemas="audit")
    assert settings.tables == "public.customers,public.orders,public.order_items"


def test_materialize_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in materialize(spark.range(3)).inputFiles())


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def count_materialized_rows():
        materialized_df = materialize(spark.range(3))
        intermediate_files.extend(materialized_df.inputFiles())
        return materialized_df.groupBy().count()

    assert_rows_equal(materialize_with_cleanup(spark, count_materialized_rows), [(3,)])
    assert intermediate_files and not any(
        HadoopPath(spark, file).exists() for file in intermediate_files
    )


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_DIR_CONF: "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_open_topic_selects_implementation_from_uri():
    assert open_topic("/data/out", "changes") == FolderTopic("changes", "/data/out")
    assert open_topic("kafka://a:9092,b:9092", "changes") == KafkaTopic(
        "changes", "a:9092,b:9092"
    )
    assert open_topic("kafka://a:9092/raw", "changes") == KafkaTopic("raw", "a:9092")


def test_kafka_uses_null_keys_acks_all_idempotence_and_read_committed(spark):
    topic = KafkaTopic("changes", "localhost:9092")
    kafka_df = topic.to_kafka(
        create_df(spark, [(1, "{}")], "record_id bigint, body string")
    )
    assert kafka_df.first().asDict() == {"topic": "changes", "key": None, "value": "{}"}
    assert topic.producer_options["kafka.acks"] == "all"
    assert topic.producer_options["kafka.enable.idempotence"] == "true"
    assert topic.consumer_options["kafka.isolation.level"] == "read_committed"


def test_kafka_stream_limits_offsets_per_trigger(spark, monkeypatch):
    options = {}
    monkeypatch.setattr(
        DataStreamReader,
        "options",
        lambda reader, **kwargs: options.update(kwargs) or reader,
    )
    monkeypatch.setattr(
        DataStreamReader, "load", lambda _: SimpleNamespace(select=lambda *_: None)
    )
    topic = KafkaTopic("changes", "localhost:9092")
    topic.feed_stream(spark)
    assert options["maxOffsetsPerTrigger"] > 500
    topic.feed_stream(spark, batch_records=500)
    assert options["maxOffsetsPerTrigger"] == 500


def test_kafka_messages_are_converted_to_feed_schema(spark):
    timestamp = datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc)
    position_ddl = "topic string, partition int, offset bigint"
    schema = f"key binary, value binary, {position_ddl}, timestamp timestamp"
    feed = KafkaTopic.to_feed(
        create_df(spark, [(None, "é".encode(), "raw", 2, 3, timestamp)], schema)
    )
    assert feed.dtypes == create_df(spark, [], FEED_SCHEMA).dtypes
    assert_rows_equal(
        feed, [(3 * 2**16 + 2, "raw", 2, 3, timestamp.replace(tzinfo=None), None, "é")]
    )
