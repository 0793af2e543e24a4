"""Tests for table replication: composite keys, resumable backfills and schema evolution."""

import json
from collections import Counter, defaultdict
from dataclasses import replace
from decimal import Decimal

import pytest

from rowtide.jobs import backfill
from rowtide.lake import Lake
from rowtide.lake.learned import get_inferred_tables
from rowtide.model import TableHistory, TableSpec
from rowtide.operators.envelope import encode_events, rebuild_from_feed, typed_changes
from rowtide.plans.catalog import get_all_queries, get_equivalent_sql
from rowtide.plans.data import ShopData
from rowtide.plans.replication import queries
from rowtide.settings import Settings
from rowtide.shop import ORDERS, TABLES
from rowtide.sources.tables import FEED_SCHEMA, stream_table
from rowtide.sources.topics import FolderTopic
from rowtide.streaming import delivery, evolving
from rowtide.streaming.capture import capture
from rowtide.streaming.replicas import maintain_replicas
from rowtide.streaming.runner import await_all
from tests.support import (
    assert_rows_equal,
    data_dir,
    uncommit_last_batch,
    create_df,
    identity_of,
    write_parquet_atomically,
    parse_body,
    run_sql,
    read_table_rows,
    create_arrow_table,
)

SPARK_TYPE_NAMES = {bool: "boolean", str: "string", int: "bigint"}


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir("sf0.01")


@pytest.fixture
def bins(spark):
    return TableSpec.of("bins", "depot string, slot int, label string", "depot", "slot")


def make_change_rows(*changes):
    return [
        dict(zip(("lsn", "op", "depot", "slot", "label"), row), ts_ms=0)
        for row in changes
    ]


def test_composite_key_events_round_trip_with_types(spark, bins):
    changes = make_change_rows(
        (1, "c", "", 1, "a"), (2, "c", "é", 1), (3, "d", "é", 1), (4, "c", "x")
    )
    events_df = encode_events(create_df(spark, changes, bins.log_schema), bins)
    feed_df = events_df.selectExpr("lsn AS record_id", "body")
    assert_rows_equal(
        typed_changes(feed_df, bins).select(bins.keys), [("", 1), ("é", 1), ("é", 1)]
    )
    assert_rows_equal(rebuild_from_feed(feed_df, bins), [("", 1, "a")])


def test_composite_keys_are_preserved_across_capture_delivery_and_restarts(
    spark, bins, tmp_path, caplog
):
    topic = FolderTopic("changes", f"{tmp_path}/topic")
    replica_lake, event_lake, no_spec_lake = (
        Lake(spark, f"{tmp_path}/{name}") for name in ("r", "e", "b")
    )
    rows = [("a", 1, "kept"), ("a", 2, "old"), ("A", 1, "old")]
    snapshot_df = create_df(spark, rows, bins.row_schema)
    batches = [
        [(5, "u", "a", 2, "tie 2"), (6, "d", "A", 1), (7, "u", "a", None, "keyless")],
        [
            (5, "u", "a", 2, "tie 1"),
            (-1, "u", "A", 1, "late"),
            (7, "u", "a", None, "keyless"),
        ],
    ]
    for changes in batches:
        write_parquet_atomically(
            create_arrow_table(make_change_rows(*changes), bins.log_schema),
            tmp_path / "log",
        )
        log_df = stream_table(spark, f"{tmp_path}/log", bins.log_schema)
        table = TableHistory(bins, snapshot_df, log_df, snapshot_ms=0)
        await_all(capture([table], topic, f"{tmp_path}/state", Settings(tables=".*")))
        maintain_replicas(
            topic.feed_stream(spark), [bins], replica_lake
        ).awaitTermination()
        uncommit_last_batch(tmp_path / "r")
    assert_rows_equal(
        replica_lake.read("bins"), [("a", 1, "kept", None), ("a", 2, "tie 2", 5)]
    )
    assert_rows_equal(
        replica_lake.read(delivery.QUARANTINE).select("reason"), [("bad_key",)]
    )

    delivery.deliver_exactly_once(
        topic.feed_stream(spark), event_lake, specs=[bins]
    ).awaitTermination()
    key_counts = Counter(
        row.row_key for row in event_lake.read(delivery.EVENTS).collect()
    )
    format_key = '{{"depot":"{}","slot":{}}}'.format
    assert key_counts == {
        format_key("a", 1): 1,
        format_key("a", 2): 2,
        format_key("A", 1): 3,
    }
    delivery.deliver_exactly_once(
        topic.feed_stream(spark), no_spec_lake
    ).awaitTermination()
    assert "8 events lack their key; is 'bins' described?" in caplog.text


def test_backfill_interrupted_twice_delivers_each_row_exactly_once(spark, folder):
    rows = queries.resumable_backfill(spark, folder).collect()
    captured_rows = run_sql(
        get_equivalent_sql(get_all_queries()["capture_to_topic"]), folder
    ).to_pylist()
    expected = [
        (
            row["table_name"],
            row["id"],
            "r",
            image.removeprefix('{"before":null,"after":'),
        )
        for row in captured_rows
        if '"snapshot":"true"' in row["body"]
        for image in [row["body"].rpartition(',"source":')[0]]
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    for step_col, run_col in (("piece_no", "publish_run"), ("batch_no", "consume_run")):
        rows_per_step = Counter(row[step_col] for row in rows)
        assert sorted(rows_per_step) == list(range(1, len(rows_per_step) + 1))
        assert max(rows_per_step.values()) <= -(-len(rows) // 5)
        assert all(row[run_col] == 1 + (row[step_col] > 2) for row in rows)


def test_backfill_of_derived_snapshot_is_idempotent(spark, odd_dir, tmp_path):
    table = ShopData(spark, odd_dir).history(ORDERS)
    table = replace(table, snapshot=table.snapshot.distinct().repartition(3))
    topic = FolderTopic("changes", f"{tmp_path}/topic", backfill.PIECE_COLUMNS)
    lake = Lake(spark, f"{tmp_path}/lake")
    for run_id in (1, 2):
        backfill.publish_snapshots([table], topic, f"{tmp_path}/state", 11, 20, run_id)
        backfill.consume_backlog(topic, lake, 20, run_id).awaitTermination()
    consumed_df = lake.read(backfill.CONSUMED_TABLE)
    assert_rows_equal(
        consumed_df.select("publish_run", "consume_run"),
        [(1, 1)] * table.snapshot.count(),
    )
    assert_rows_equal(rebuild_from_feed(consumed_df, ORDERS), table.snapshot)


def test_synced_tables_match_feed_replay(spark, folder):
    initial_columns = defaultdict(
        lambda: ["id"], {(spec.schema, spec.name): spec.names for spec in TABLES}
    )
    latest_by_key = {}
    column_types = defaultdict(lambda: defaultdict(set, id={"bigint"}))
    for record in read_table_rows(folder, "change_feed"):
        event = parse_body(record["body"])
        if identity := identity_of(event):
            table_key, row_key, (lsn, op) = identity[:2], identity[:3], identity[3:]
            after = {} if op == "d" else event["after"]
            row_version = (op != "r", lsn, op != "d", record["record_id"], after)
            latest_by_key[row_key] = max(row_version, latest_by_key.get(row_key, ()))
            for column in after.keys() - initial_columns[table_key]:
                if after[column] is not None:
                    column_types[table_key][column].add(
                        SPARK_TYPE_NAMES.get(type(after[column]), "json")
                    )
    expected = {
        (*row_key, column): (
            lsn,
            min(dtypes) if len(dtypes) == 1 else "json",
            after.get(column),
        )
        for row_key, (_, lsn, exists, _, after) in latest_by_key.items()
        for column, dtypes in column_types[row_key[:2]].items()
        if exists
    }
    cells = queries.sync_evolving_tables(spark, folder).collect()
    assert len(cells) == len(expected) > len(latest_by_key) / 2
    for *cell_key, lsn, dtype, text_value, json_value in cells:
        value = (
            text_value
            if dtype == "string"
            else parse_body(text_value or json_value or "null")
        )
        assert (lsn, dtype, value) == expected[tuple(cell_key)]
        assert (text_value if dtype == "json" else json_value) is None


def test_schema_evolution_adds_and_widens_columns_across_restarts(spark, tmp_path):
    def make_source_metadata(table, lsn):
        return {"schema": "public", "table": table, "lsn": lsn, "ts_ms": 0}

    def sync_changes(*changes):
        bodies = [
            f'{{"op":"u","source":{json.dumps(make_source_metadata(table, lsn))},"after":{after}}}'
            for table, lsn, after in changes
        ]
        records = [{"record_id": hash(body), "body": body} for body in bodies]
        write_parquet_atomically(
            create_arrow_table(records, FEED_SCHEMA), tmp_path / "feed"
        )
        stream_df = stream_table(spark, f"{tmp_path}/feed", FEED_SCHEMA)
        evolving.sync_tables(
            stream_df, [ORDERS.only("total_amount")], lake
        ).awaitTermination()
        return {
            table.name: table.read(lake.version())
            for table in get_inferred_tables(lake.version())
        }

    lake = Lake(spark, f"{tmp_path}/lake")
    initial_tables = sync_changes(
        ("orders", 1, '{"id":1,"total_amount":"1.50","note":"7","unused":null}')
    )
    assert initial_tables["orders"].dtypes[1:3] == [
        ("total_amount", "decimal(10,2)"),
        ("note", "string"),
    ]
    evolved_tables = sync_changes(
        ("orders", 2, '{"id":2,"total_amount":1.5,"note":1e999,"a.b c":true}'),
        ("../Odd*", 3, '{"id":1,"x":1,"X":"other"}'),
    )
    expected = [(1, Decimal("1.50"), '"7"', None, 1), (2, None, "1e999", True, 2)]
    assert_rows_equal(evolved_tables["orders"], expected)
    assert evolved_tables["../Odd*"].collect() == [(1, "other", 1, 3)]
    type_mismatches_df = lake.read(evolving.MISFITS).select(
        "id", "column_name", "json_value"
    )
    assert_rows_equal(type_mismatches_df, [(2, "total_amount", "1.5")])
