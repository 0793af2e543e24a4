"""Tests for capture, relay, replay and fan-out across interruptions and restarts."""

import time
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, col, unix_millis, window

from rowtide.lake import Lake
from rowtide.plans.catalog import get_equivalent_sql
from rowtide.plans.data import ShopData
from rowtide.plans.publishing import queries
from rowtide.settings import Settings
from rowtide.shop import TABLES
from rowtide.sources.tables import FEED_SCHEMA, read_table, stream_table
from rowtide.sources.topics import RECORD_SCHEMA, FolderTopic
from rowtide.streaming import progress, relay, runner
from rowtide.streaming.capture import capture, open_publish_state
from rowtide.streaming.runner import await_all
from tests.support import (
    assert_rows_equal,
    drop_last_log_entry,
    uncommit_last_batch,
    write_parquet_atomically,
    collect_rows,
    run_sql,
    create_arrow_table,
)

RELAYED_SCHEMA = f"record_id bigint, {RECORD_SCHEMA}, event_ms bigint"


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(Settings.topic, f"{tmp_path}/topic")


@pytest.fixture
def land_half(spark, odd, tmp_path):
    """Provide a function that writes the next half of the edge-case feed and returns the stream."""
    halves = [odd["change_feed"][start::2] for start in (0, 1)]

    def write_next_half():
        write_parquet_atomically(halves.pop(), tmp_path / "feed")
        return stream_table(spark, f"{tmp_path}/feed", FEED_SCHEMA)

    return write_next_half


def run_reference_query(query, input_dir, projection="*", condition="true"):
    return run_sql(
        f"SELECT {projection} FROM ({get_equivalent_sql(query)}) WHERE {condition}",
        input_dir,
    )


def test_capture_snapshots_newly_added_tables(spark, odd_dir, topic, tmp_path):
    tables = [ShopData(spark, odd_dir).live_history(spec) for spec in TABLES]
    await_all(
        capture(tables, topic, f"{tmp_path}/state", Settings(tables="PUBLIC.orders"))
    )
    expected_orders = run_reference_query(
        queries.capture_to_topic, odd_dir, "body", "table_name = 'orders'"
    )
    assert_rows_equal(topic.read(spark).select("body"), expected_orders)

    await_all(
        capture(tables, topic, f"{tmp_path}/state", Settings(tables="", schemas=None))
    )
    expected_all = run_reference_query(queries.capture_to_topic, odd_dir, "body")
    assert_rows_equal(topic.read(spark).select("body"), expected_all)
    with pytest.raises(ValueError, match="no table matches"):
        capture(tables, topic, f"{tmp_path}/state", Settings(schemas="audit"))


def test_relay_recovers_from_failed_write_and_batch_replay(
    spark, odd_dir, land_half, topic, tmp_path
):
    state_dir = tmp_path / "state"
    relay.relay(land_half(), topic, str(state_dir)).awaitTermination()
    committed_count = topic.read(spark).count()

    stream_df = land_half()
    failing_df = stream_df.where(
        assert_true(col("record_id") < 1000, "disk full").isNull()
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        relay.relay(failing_df, topic, str(state_dir)).awaitTermination()
    assert topic.read(spark).count() == committed_count

    relay.relay(stream_df, topic, str(state_dir)).awaitTermination()
    uncommit_last_batch(state_dir)
    relay.relay(stream_df, topic, str(state_dir)).awaitTermination()
    assert_rows_equal(
        topic.read(spark, RELAYED_SCHEMA),
        run_reference_query(queries.relay_events, odd_dir),
    )


def test_uncommitted_files_from_interrupted_load_are_ignored(spark, tmp_path):
    def run_load(run_id):
        stream_df = stream_table(spark, f"{tmp_path}/landing", "n int")
        relay.load_new_files(stream_df, str(target_dir), run_id).awaitTermination()

    def read_target():
        return read_table(spark, str(target_dir), "n int, load_run int")

    target_dir = tmp_path / "target"
    for run_id in (1, 2):
        write_parquet_atomically(
            create_arrow_table([(run_id,), (run_id,)], "n int"), tmp_path / "landing"
        )
        run_load(run_id)
    # Simulate run 2 crashing after writing its files but before committing them to the sink log.
    uncommit_last_batch(target_dir)
    drop_last_log_entry(target_dir / "_spark_metadata")
    assert_rows_equal(read_target(), [(1, 1)] * 2)

    run_load(2)
    run_load(3)
    assert_rows_equal(read_target(), [(1, 1), (2, 2)] * 2)
    assert len(list(target_dir.glob("*.parquet"))) == 3


def test_running_relay_ingests_new_files(
    spark, odd_dir, land_half, topic, tmp_path, monkeypatch
):
    assert runner.COMMIT_INTERVAL == "60 seconds"
    monkeypatch.setattr(runner, "COMMIT_INTERVAL", "100 milliseconds")
    query = relay.relay(land_half(), topic, f"{tmp_path}/state", continuous=True)
    try:
        query.processAllAvailable()
        land_half()
        time.sleep(0.3)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        topic.read(spark, RELAYED_SCHEMA),
        run_reference_query(queries.relay_events, odd_dir),
    )


def test_relayed_stream_supports_event_time_windows(spark, odd_dir, tmp_path):
    events_df = relay.relay_stream(ShopData(spark, odd_dir).feed_stream())
    windowed_df = events_df.groupBy(window("event_time", "1 day")).count()
    counts_df = windowed_df.select(unix_millis("window.end").alias("end_ms"), "count")
    runner.append_to_folder(counts_df, str(tmp_path)).awaitTermination()
    closed_windows_sql = f"""
        SELECT (event_ms // 86400000 + 1) * 86400000 AS end_ms, count(*)
        FROM ({get_equivalent_sql(queries.relay_events)})
        GROUP BY end_ms QUALIFY end_ms < max(max(event_ms)) OVER ()"""
    assert_rows_equal(
        read_table(spark, str(tmp_path), counts_df.schema),
        run_sql(closed_windows_sql, odd_dir),
    )


def test_relay_progress_is_recorded_once_per_batch(
    spark, odd, land_half, topic, tmp_path
):
    metrics_lake = Lake(spark, f"{tmp_path}/monitor")
    for _ in range(2):
        query = relay.relay(land_half(), topic, f"{tmp_path}/state")
        progress.monitor_query(query, metrics_lake)
    progress.monitor_query(query, metrics_lake)

    batches = collect_rows(
        metrics_lake.read(progress.PROGRESS_TABLE).orderBy("batch_id")
    )
    assert [batch["batch_id"] for batch in batches] == [0, 1]
    assert sum(batch["input_rows"] for batch in batches) == odd["change_feed"].num_rows
    assert sum(batch["output_rows"] for batch in batches) == topic.read(spark).count()
    for batch in batches:
        assert batch["rows_per_second"] > 0 and batch["state_rows"] == 0
        assert 0 < batch["least_delay_ms"] <= batch["greatest_delay_ms"]


def test_records_all_batches_beyond_recent_progress_limit(spark, odd, topic, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.numRecentProgressUpdates", 5)
    for offset in range(12):
        write_parquet_atomically(odd["change_feed"].slice(offset, 1), tmp_path / "feed")
    stream_df = stream_table(
        session, f"{tmp_path}/feed", FEED_SCHEMA, files_per_batch=1
    )
    metrics_lake = Lake(session, f"{tmp_path}/monitor")
    progress.monitor_query(
        relay.relay(stream_df, topic, f"{tmp_path}/state"), metrics_lake
    )
    assert_rows_equal(
        metrics_lake.read(progress.PROGRESS_TABLE).select("batch_id"), spark.range(12)
    )


def test_relay_rejects_mismatched_topic_and_state_dir(land_half, topic, tmp_path):
    relay.relay(land_half(), topic, f"{tmp_path}/state").awaitTermination()
    stream_df = land_half()
    with pytest.raises(ValueError, match="is not the state folder"):
        relay.relay(stream_df, topic, f"{tmp_path}/second-state")
    with pytest.raises(ValueError, match="is not the state folder"):
        relay.relay(
            stream_df, FolderTopic("other", f"{tmp_path}/other"), f"{tmp_path}/state"
        )


def test_second_compaction_requires_new_topic(spark, odd_dir, topic):
    feed_df = ShopData(spark, odd_dir).feed()
    topic.publish_compacted(feed_df.limit(1))
    with pytest.raises(FileExistsError, match="new topic"):
        topic.publish_compacted(feed_df)


def test_partial_batch_is_ignored_until_republished(spark, topic, tmp_path):
    records_df = spark.range(8, numPartitions=4).select(
        col("id").cast("string").alias("body")
    )
    for batch_name in ("whole", "half"):
        topic.publish(records_df, batch_name)
    (tmp_path / "topic/half/_SUCCESS").unlink()
    next((tmp_path / "topic/half").glob("part-*")).unlink()
    assert_rows_equal(topic.feed(spark).select("body"), records_df)
    with pytest.raises(ValueError, match="let the publisher finish"):
        topic.feed_stream(spark)

    topic.publish(records_df, "half")
    assert_rows_equal(topic.feed(spark).select("body"), records_df.union(records_df))


def test_interrupted_snapshot_resends_only_in_flight_chunk(spark, odd_dir, tmp_path):
    table = replace(ShopData(spark, odd_dir).history(TABLES[1]), log=None)
    sent_chunks = []

    def flaky_publish(records_df, *_):
        sent_chunks.append([row.id for row in records_df.collect()])
        if len(sent_chunks) == 3:
            raise ConnectionError

    fake_topic = SimpleNamespace(
        name="changes", create=lambda _: None, publish=flaky_publish
    )
    with pytest.raises(ConnectionError):
        capture([table], fake_topic, str(tmp_path), piece_rows=4)
    capture([table], fake_topic, str(tmp_path), piece_rows=9)
    assert sent_chunks.pop(2) == sent_chunks[2] and max(map(len, sent_chunks)) == 4
    assert_rows_equal(
        [(key,) for chunk in sent_chunks for key in chunk], table.snapshot.select("id")
    )


def test_capture_state_is_deduplicated(spark, odd_dir, topic, tmp_path):
    shop, spec = ShopData(spark, odd_dir), TABLES[1]
    await_all(capture([shop.live_history(spec)], topic, f"{tmp_path}/state"))
    published_df = open_publish_state(shop.history(spec), f"{tmp_path}/state").read(
        "published"
    )
    assert (
        published_df.count()
        == shop.log(spec).distinct().count()
        < shop.log(spec).count()
    )


def test_progress_report_covers_entire_feed(spark, odd, odd_dir):
    batches = collect_rows(queries.stream_progress_report(spark, odd_dir))
    assert len(batches) > 1
    assert sum(batch["input_rows"] for batch in batches) == odd["change_feed"].num_rows


def test_consumer_groups_track_progress_independently(
    spark, odd_dir, land_half, tmp_path
):
    def consume(stream_df, group):
        settings = Settings(group=group)
        groups_dir = f"{tmp_path}/groups"
        relay.replay_topic(stream_df, groups_dir, settings).awaitTermination()
        return read_table(
            spark, relay.consumer_group_path(groups_dir, settings), FEED_SCHEMA
        ).drop("topic")

    expected = run_reference_query(queries.topic_replay, odd_dir)
    assert 0 < consume(land_half(), "early").count() < expected.num_rows
    stream_df = land_half()
    assert_rows_equal(consume(stream_df, "early"), expected)
    assert_rows_equal(consume(stream_df, "../late group"), expected)


def test_stopped_sink_catches_up_independently(spark, odd_dir, land_half, tmp_path):
    def read_sink(sink):
        return read_table(
            spark, f"{tmp_path}/sinks/{sink}", "record_id bigint, body string"
        )

    def get_expected_rows(sink):
        return run_reference_query(
            queries.stream_fan_out, odd_dir, "record_id, body", f"sink = '{sink}'"
        )

    await_all(relay.fan_out(relay.routes(land_half(), TABLES), f"{tmp_path}/sinks"))
    sinks = relay.routes(land_half(), TABLES)
    active_sinks = {sink: df for sink, df in sinks.items() if sink != "orders"}
    await_all(relay.fan_out(active_sinks, f"{tmp_path}/sinks"))
    assert_rows_equal(read_sink("deletes"), get_expected_rows("deletes"))
    assert read_sink("orders").count() < get_expected_rows("orders").num_rows

    await_all(relay.fan_out(sinks, f"{tmp_path}/sinks"))
    for sink in sinks:
        assert_rows_equal(read_sink(sink), get_expected_rows(sink))


def test_stop_together_stops_all_continuous_queries_on_failure(
    spark, odd_dir, tmp_path
):
    stream_df = ShopData(spark, odd_dir).feed_stream()
    failing_df = stream_df.where(
        assert_true(col("record_id") < 0, "disk full").isNull()
    )
    sink_queries = relay.fan_out(
        {"sound": stream_df, "broken": failing_df}, str(tmp_path), continuous=True
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        await_all(sink_queries, stop_together=True)
    assert not any(query.isActive for query in sink_queries)


def test_folder_topic_rejects_stream_writer_after_batch_publish(spark, odd_dir, topic):
    shop = ShopData(spark, odd_dir)
    topic.publish(shop.feed(), "first")
    topic.publish(shop.feed(), "first")
    assert topic.read(spark).count() == shop.feed().count()
    with pytest.raises(ValueError, match="would hide"):
        topic.stream_writer(shop.feed_stream(), f"{topic.path}-state")
