"""Tests for streaming job output as event time advances and late changes arrive."""

from collections import Counter

import pytest

from rowtide.functions.times import HOUR_MS, MINUTE_MS
from rowtide.lake import Lake
from rowtide.plans.live.queries import closed_window_counts
from rowtide.session import SHUFFLE_PARTITIONS_CONF
from rowtide.shop import ORDERS
from rowtide.sources.tables import read_table, stream_table
from rowtide.streaming import alerts, windows
from rowtide.streaming.runner import SMALL_STATE_PARTITIONS
from tests.support import (
    assert_rows_equal,
    data_dir,
    write_parquet_atomically,
    read_table_rows,
    create_arrow_table,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that appends (lsn, id, op, ts_ms, status) order changes and returns the stream."""

    def append_changes(*changes):
        rows = [
            dict(zip(("lsn", "id", "op", "ts_ms", "status"), change))
            for change in changes
        ]
        write_parquet_atomically(
            create_arrow_table(rows, ORDERS.log_schema), tmp_path / "log"
        )
        return stream_table(spark, f"{tmp_path}/log", ORDERS.log_schema)

    return append_changes


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, f"{tmp_path}/lake")


def test_alerts_fire_on_event_time_and_are_retracted_by_late_changes(arrive, lake):
    def run_alerts(*changes):
        alerts.alert_on_stalled_orders(
            arrive(*changes), lake, "NEW", 100
        ).awaitTermination()
        return sorted(row.id for row in lake.read(alerts.ALERTS_TABLE).collect())

    assert run_alerts(*((key, key, "c", 0, "NEW") for key in (1, 2, 3))) == []
    assert run_alerts((10, 9, "u", 100, "PAID")) == []
    assert run_alerts((11, 9, "u", 101, "PAID")) == [1, 2, 3]
    assert run_alerts((4, 1, "u", 100, None), (5, 2, "d", 101, None)) == [2, 3]


def test_late_change_merges_two_sessions(arrive, lake):
    def sessionize(*changes):
        windows.maintain_sessions(arrive(*changes), lake, gap_ms=10).awaitTermination()
        return lake.read(windows.SESSIONS)

    initial_df = sessionize((1, 7, "c", 0), (3, 7, "d", 20), (4, 7, "c", 31))
    assert_rows_equal(
        initial_df,
        [(7, 0, 0, 1, 1, "c"), (7, 20, 20, 1, 3, "d"), (7, 31, 31, 1, 4, "c")],
    )
    merged_df = sessionize((2, 7, "u", 10), (1, 7, "c", 0))
    assert_rows_equal(merged_df, [(7, 0, 20, 3, 3, "d"), (7, 31, 31, 1, 4, "c")])
    version = lake.version()
    rewritten_df = version.stored(
        windows.SESSIONS, version.parts(windows.SESSIONS)[-1:]
    )
    assert {row.start_ms for row in rewritten_df.collect()} == {0, 20}


def test_lake_rejects_different_job_or_parameters(arrive, lake):
    changes = arrive((1, 7, "c", 0))
    windows.maintain_sessions(changes, lake, gap_ms=10).awaitTermination()
    with pytest.raises(ValueError, match="holds sessions with gaps of 10 ms"):
        windows.maintain_sessions(changes, lake, gap_ms=20)
    with pytest.raises(ValueError, match="use another lake"):
        windows.maintain_sliding_revenue(changes, lake, 100, 50)
    assert lake.newest() == 1


def test_closed_window_state_is_evicted_and_late_rows_are_reported(
    spark, arrive, tmp_path
):
    def run_window_counts(*event_times):
        changes = arrive(*((0, 0, "u", ts_ms) for ts_ms in event_times))
        query = windows.count_closed_windows(
            changes, f"{tmp_path}/counts", 100, lateness_ms=10
        )
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numRowsTotal == 1
        return read_table(spark, f"{tmp_path}/counts", windows.COUNTS_SCHEMA)

    assert_rows_equal(run_window_counts(100, 199, 210), [(100, 2)])
    assert_rows_equal(run_window_counts(150, 151, 200, 310), [(100, 2), (200, 2)])
    log = read_table(spark, f"{tmp_path}/log", ORDERS.log_schema)
    assert_rows_equal(
        windows.report_late_rows(log, f"{tmp_path}/counts", 100, 10), [(100, 2)]
    )


def test_window_state_uses_fewer_partitions_without_changing_session_conf(
    spark, arrive, tmp_path, request
):
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_CONF)
    request.addfinalizer(
        lambda: spark.conf.set(SHUFFLE_PARTITIONS_CONF, original_partitions)
    )
    spark.conf.set(SHUFFLE_PARTITIONS_CONF, 5000)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            spark.conf,
            "set",
            lambda *_: pytest.fail("the caller's session was changed"),
        )
        query = windows.count_closed_windows(
            arrive((1, 1, "c", 100)), f"{tmp_path}/n", 100, 10
        )
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == SMALL_STATE_PARTITIONS
    )
    assert spark.conf.get(SHUFFLE_PARTITIONS_CONF) == "5000"


@pytest.mark.parametrize("shop", ["odd", "sample"])
def test_closed_hourly_windows_count_all_on_time_rows(spark, odd_dir, shop):
    folder = odd_dir if shop == "odd" else data_dir("sf0.001")
    lateness_ms = 10 * MINUTE_MS
    log = [
        (row["capture_ms"], row["ts_ms"])
        for row in read_table_rows(folder, "order_log")
    ]
    total_counts = Counter()
    on_time_counts = Counter()
    for capture_ms, commit_ms in log:
        hour = commit_ms // HOUR_MS * HOUR_MS
        total_counts[hour] += 1
        on_time_counts[hour] += commit_ms + lateness_ms > max(
            ts for arrival_ms, ts in log if arrival_ms <= capture_ms
        )
    closed_hours = {
        hour
        for hour in total_counts
        if hour + HOUR_MS + lateness_ms <= max(ts for _, ts in log)
    }

    emitted = closed_window_counts(spark, folder).collect()
    counts = dict(emitted)
    assert len(counts) == len(emitted) and set(counts) <= closed_hours
    assert all(
        on_time_counts[hour] <= counts.get(hour, 0) <= total_counts[hour]
        for hour in closed_hours
    )
