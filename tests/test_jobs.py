"""Tests for batch job output and rerun behavior."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowtide.analytics.sales import build_order_documents
from rowtide.functions.times import DAY_MS
from rowtide.jobs import dead_letters, export, initial_load
from rowtide.jobs.daily_versions import LateChangesError, commit_daily_versions
from rowtide.jobs.migration import store_across_migration
from rowtide.jobs.replica_repair import repair_replica
from rowtide.lake import ExpiredVersionError, Lake
from rowtide.model import TableHistory
from rowtide.operators import state
from rowtide.operators.events import EVENT_KEY_COLUMNS
from rowtide.plans.catalog import get_equivalent_sql
from rowtide.plans.data import CLOCK, MID_MONTH_MS, ShopData
from rowtide.plans.loading.queries import load_source_tables
from rowtide.plans.storage.queries import MIGRATED_ORDERS, MIGRATION_MS
from rowtide.shop import ORDER_ITEMS, ORDERS, TABLES
from rowtide.sources.topics import FolderTopic
from tests.support import (
    MALFORMED,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    identity_of,
    parse_body,
    collect_rows,
)


@pytest.fixture
def shop(spark, odd_dir):
    return ShopData(spark, odd_dir)


def test_interrupted_load_resumes_with_original_timestamp(
    spark, shop, tmp_path, monkeypatch
):
    dumps = shop.dumps()
    write_once = initial_load.write_once

    def fail_on_orders_write(df, path):
        if path.endswith("tables/orders"):
            raise OSError("the storage is unreachable")
        return write_once(df, path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(initial_load, "write_once", fail_on_orders_write)
        initial_load.load_tables(list(dumps.values()), str(tmp_path), CLOCK)
    assert [path.name for path in (tmp_path / "tables").iterdir()] == ["customers"]
    load_report = initial_load.load_tables(
        list(dumps.values()), str(tmp_path), datetime(2030, 1, 1)
    )

    assert_matches_sql(load_report, get_equivalent_sql(load_source_tables), shop.folder)
    for spec, lines in dumps.values():
        table_report = load_report.where(col("table_name") == spec.name)
        loaded_df = spark.read.parquet(f"{tmp_path}/tables/{spec.name}")
        assert loaded_df.schema == spec.row_schema
        assert_rows_equal(
            loaded_df.select("id"),
            table_report.where("verdict = 'loaded'").select("id"),
        )
        rejected_df = table_report.where("verdict != 'loaded'").select(
            "line_no", "verdict"
        )
        quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/{spec.name}")
        assert_rows_equal(quarantine_df, lines.join(rejected_df, "line_no"))
    order_dates = (
        spark.read.parquet(f"{tmp_path}/tables/orders").select("order_date").distinct()
    )
    assert_rows_equal(order_dates, [(CLOCK,)])


def test_loading_child_table_before_parent_raises(shop, tmp_path):
    with pytest.raises(ValueError, match="must be loaded before"):
        initial_load.load_tables([shop.dump(ORDERS)], str(tmp_path))


def test_export_writes_one_line_per_record_and_saves_malformed_records(
    spark, shop, tmp_path, caplog
):
    export_dir = tmp_path / "export"
    report = collect_rows(export.export_simplified(shop.feed(), str(export_dir)))
    output_lines = b"".join(
        path.read_bytes() for path in export_dir.glob("part-*")
    ).splitlines()
    assert sorted(line.decode() for line in output_lines) == sorted(
        row["line"] for row in report
    )
    malformed = [
        row for row in collect_rows(shop.feed()) if parse_body(row["body"]) is MALFORMED
    ]
    assert_rows_equal(
        spark.read.parquet(f"{export_dir}/{export.MALFORMED_FOLDER}"), malformed
    )
    assert f"{len(malformed)} malformed records" in caplog.text

    with pytest.raises(FileExistsError):
        export.export_simplified(shop.feed().limit(1), str(export_dir))
    assert spark.read.text(str(export_dir)).count() == len(report)


def test_order_documents_preserve_exact_amounts_and_exclude_orphan_items(
    spark, tmp_path, hot_splitting
):
    def build_history(spec, rows):
        return TableHistory(
            spec,
            create_df(spark, rows, spec.row_schema),
            create_df(spark, [], spec.log_schema),
        )

    orders = build_history(
        ORDERS, [{"id": 1, "total_amount": Decimal("0.10")}, {"id": 2}]
    )
    item_rows = [
        (-key, 1 if key < 4 else 9, "lamp", None, Decimal("5.00")) for key in range(20)
    ]
    documents = build_order_documents(orders, build_history(ORDER_ITEMS, item_rows))
    export.export_order_documents(documents, f"{tmp_path}/out")
    exported = spark.read.text(f"{tmp_path}/out").orderBy("value").collect()
    first, second = (json.loads(row.value) for row in exported)
    item = {"product_name": "lamp", "quantity": None, "price": "5.00"}
    assert first["order_items"] == [{"id": key, **item} for key in (-3, -2, -1, 0)]
    assert (first["total_amount"], second["order_items"]) == ("0.10", [])


def test_every_record_is_either_valid_or_dead_lettered(shop, tmp_path):
    valid_df, dead_letter_df = dead_letters.split_dead_letters(
        shop.feed(), TABLES, f"{tmp_path}/split"
    )
    assert not valid_df.isEmpty() and not dead_letter_df.isEmpty()
    assert_rows_equal(valid_df.unionByName(dead_letter_df.drop("reason")), shop.feed())


def test_recovered_changes_are_published_once(spark, shop, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake")
    topic = FolderTopic("changes", f"{tmp_path}/topic")
    for records in (shop.feed(), shop.feed(), shop.feed().where("record_id > 600")):
        dead_letters.replay_dead_letters(records, lake, topic)

    recovered_df = lake.read(dead_letters.RECOVERED)
    published_keys = [
        identity_of(parse_body(row.body)) for row in topic.read(spark).collect()
    ]
    assert published_keys
    assert_rows_equal(
        published_keys,
        recovered_df.where("NOT already_seen").select(*EVENT_KEY_COLUMNS).distinct(),
    )
    recovered_ids = {row.record_id for row in recovered_df.collect()}
    rejected = [
        row
        for row in collect_rows(shop.feed())
        if not identity_of(parse_body(row["body"]))
    ]
    unrecoverable = [row for row in rejected if row["record_id"] not in recovered_ids]
    assert_rows_equal(lake.read(dead_letters.QUARANTINE), unrecoverable)


def test_replica_repair_is_idempotent(spark, shop, tmp_path):
    lake = Lake(spark, str(tmp_path))
    source_df = shop.current(ORDERS)
    repair_args = source_df, shop.replica(ORDERS), ORDERS, lake
    repair_actions = repair_replica(*repair_args).select("remedy").distinct()
    assert_rows_equal(repair_actions, [("insert",), ("delete",), ("replace",)])
    assert_rows_equal(lake.read(ORDERS.name), source_df)
    assert repair_replica(*repair_args).isEmpty() and lake.newest() == 1


def test_daily_versions_support_time_travel_and_expire(spark, shop, tmp_path):
    lake = Lake(spark, str(tmp_path))
    history = shop.history(ORDERS)
    capture_ms = col("capture_ms")
    commit_daily_versions(history.where(capture_ms < MID_MONTH_MS), lake, keep=3)
    commit_daily_versions(history, lake, keep=3)

    days = sorted({row.capture_ms // DAY_MS for row in history.log.collect()})
    assert (lake.oldest(), lake.newest()) == (len(days) - 2, len(days))
    for version in range(lake.oldest(), lake.newest() + 1):
        history_at_version = history.where(
            capture_ms < (days[version - 1] + 1) * DAY_MS
        )
        assert_rows_equal(
            lake.read(ORDERS.name, version), state.current_rows(history_at_version)
        )
    with pytest.raises(ExpiredVersionError):
        lake.read(ORDERS.name, lake.oldest() - 1)


def test_partial_day_run_does_not_lose_changes(spark, shop, tmp_path):
    history = shop.history(ORDERS)
    capture_ms = col("capture_ms")
    max_capture_ms = history.log.agg(F.max(capture_ms)).first()[0]

    cutoff_lake = Lake(spark, f"{tmp_path}/careful")
    commit_daily_versions(
        history.where(capture_ms < max_capture_ms),
        cutoff_lake,
        keep=3,
        closed_ms=max_capture_ms,
    )
    commit_daily_versions(history, cutoff_lake, keep=3)
    assert_rows_equal(cutoff_lake.read(ORDERS.name), state.current_rows(history))

    no_cutoff_lake = Lake(spark, f"{tmp_path}/hasty")
    commit_daily_versions(history.where(col("id") % 2 == 0), no_cutoff_lake, keep=3)
    with pytest.raises(LateChangesError):
        commit_daily_versions(history, no_cutoff_lake, keep=3)
    commit_daily_versions(history, no_cutoff_lake, keep=3, merge_late=True)
    history_with_duplicates = TableHistory(
        ORDERS, history.snapshot, history.log.union(history.log)
    )
    commit_daily_versions(history_with_duplicates, no_cutoff_lake, keep=3)
    assert_rows_equal(no_cutoff_lake.read(ORDERS.name), state.current_rows(history))


def test_export_overwrites_partial_output_but_not_unrelated_directories(
    spark, shop, tmp_path
):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "part-00000.txt").write_text("cut off")
    export.export_simplified(shop.feed(), str(export_dir))
    assert spark.read.text(str(export_dir)).count() == shop.feed().count()
    with pytest.raises(FileExistsError):
        export.export_simplified(shop.feed(), str(tmp_path))


def test_migration_is_idempotent(spark, shop, tmp_path):
    lake = Lake(spark, str(tmp_path))
    for _ in range(2):
        store_across_migration(shop.feed(), ORDERS, MIGRATED_ORDERS, MIGRATION_MS, lake)
    assert lake.newest() == 2
    assert "coupon_code" not in lake.read(ORDERS.name, version=0).columns
    assert lake.version(0).parts(ORDERS.name)[0] in lake.version().parts(ORDERS.name)


def test_log_compaction_preserves_state_from_horizon_onward(shop):
    history = shop.history(ORDERS)
    compacted_log = state.compact_log(history.log, ORDERS, MID_MONTH_MS)
    assert compacted_log.count() < history.log.distinct().count()
    assert_rows_equal(
        state.compact_log(compacted_log, ORDERS, MID_MONTH_MS), compacted_log
    )
    for as_of_ms in (MID_MONTH_MS, MID_MONTH_MS + 5 * DAY_MS):
        compacted_history = TableHistory(ORDERS, history.snapshot, compacted_log)
        assert_rows_equal(
            state.rows_as_of(compacted_history, as_of_ms),
            state.rows_as_of(history, as_of_ms),
        )
