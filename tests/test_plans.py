"""Physical plan tests for the properties that determine job cost on large tables."""

import re
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from rowtide.lake import Lake
from rowtide.lake.mirror import merge_changes, seed_mirror
from rowtide.lake.totals import add_to_totals
from rowtide.lake.upkeep import compact_files
from rowtide.operators.pruning import prune_by_key_ranges
from rowtide.operators.skew import MAX_BROADCAST_ROWS, broadcast_if_small
from rowtide.operators.state import current_rows
from rowtide.plans.catalog import get_all_queries
from rowtide.plans.data import ShopData
from rowtide.shop import CUSTOMERS, ORDERS, TABLES
from rowtide.sources.tables import repartition_for_parallelism
from rowtide.streaming.mart import MART_TABLE, maintain_order_mart
from rowtide.streaming.relay import relay_stream
from tests.odd_shop import LOGS, write_tables
from tests.support import (
    assert_rows_equal,
    create_df,
    write_parquet_atomically,
    get_physical_plan,
    create_arrow_table,
)

QUERIES = get_all_queries()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("parse_events", 0),
        ("simplify_events", 0),
        ("table_filter", 0),
        ("typed_changes", 0),
        ("initial_snapshot", 0),
        ("encode_envelope", 0),
        ("column_constraint_check", 0),
        ("current_state", 1),
        ("net_changes", 1),
        ("snapshot_then_log", 1),
        ("rebuild_before_images", 1),
        ("order_analytics", 2),
    ],
)
def test_number_of_shuffles(spark, odd_dir, name, count):
    assert count_shuffles(get_physical_plan(QUERIES[name](spark, odd_dir))) == count


@pytest.mark.parametrize(
    "name",
    ["order_analytics", "typed_changes", "table_filter", "schema_compatibility_check"],
)
def test_each_body_is_parsed_once(spark, odd_dir, name):
    assert get_physical_plan(QUERIES[name](spark, odd_dir)).count("parseJson") == 1


def test_relay_parses_once_and_does_not_shuffle(spark, odd_dir):
    plan = get_physical_plan(relay_stream(ShopData(spark, odd_dir).feed()))
    assert (plan.count("parseJson"), count_shuffles(plan)) == (1, 0)


def test_changes_are_partially_deduplicated_before_shuffle(spark, odd_dir):
    _, pre_shuffle_plan = get_physical_plan(
        QUERIES["current_state"](spark, odd_dir)
    ).split("Exchange ")
    assert re.search(r"WindowGroupLimit .*, 1, Partial", pre_shuffle_plan)


def test_filters_and_projections_are_pushed_down(spark, odd_dir):
    plan = get_physical_plan(
        QUERIES["state_as_of"](spark, odd_dir).select("id", "status")
    )
    assert re.search(r"PushedFilters: \[[^]]*LessThanOrEqual\(ts_ms", plan)
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "id:bigint,status:string",
        "lsn:bigint,id:bigint,op:string,ts_ms:bigint,status:string",
    ]


def test_key_lookup_is_pushed_down_to_lake_table_scan(spark, odd_dir, tmp_path):
    lake = Lake(spark, str(tmp_path))
    with lake.transaction() as tx:
        seed_mirror(tx, ORDERS, ShopData(spark, odd_dir).snapshot(ORDERS))
    plan = get_physical_plan(lake.read(ORDERS.name).where("id = 7"))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(id,7\)", plan)


def test_batch_keys_are_pushed_down_as_range_filters(spark, odd_dir):
    log_df = ShopData(spark, odd_dir).log(ORDERS)
    keys_df = create_df(
        spark, [(3,), (5,), (None,), (2**53 + 1,), (-(2**63),)], "id bigint"
    )
    pruned_df = prune_by_key_ranges(log_df, keys_df.where("id IS NULL OR id > 0"))
    assert "And(GreaterThanOrEqual(id,5),LessThanOrEqual(id,5))" in get_physical_plan(
        pruned_df
    )
    assert_rows_equal(pruned_df, log_df.where(log_df.id.isin(3, 5, 2**53 + 1)))
    assert_rows_equal(
        prune_by_key_ranges(log_df, keys_df).join(keys_df, "id"),
        log_df.join(keys_df, "id"),
    )


def test_range_pruning_skips_gaps_in_large_key_sets(spark):
    df = spark.range(1_000_000)
    keys_df = df.where("id % 10000 < 100")
    assert_rows_equal(prune_by_key_ranges(df, keys_df), keys_df)


def test_merge_on_read_does_not_shuffle_base_files(spark, odd_dir, tmp_path):
    lake = Lake(spark, str(tmp_path))
    table = ShopData(spark, odd_dir).history(ORDERS)
    with lake.transaction() as tx:
        seed_mirror(tx, ORDERS, table.snapshot)
        merge_changes(tx, ORDERS, table.log.where("lsn % 10 > 0"))
    compact_files(lake, ORDERS.name)
    (base_part,) = lake.version().parts(ORDERS.name)
    with lake.transaction() as tx:
        merge_changes(tx, ORDERS, table.log.where("lsn % 10 <= 0"))

    def find_shuffled_files(node, is_shuffled=False):
        if node.nodeName().startswith("Scan"):
            return list(node.relation().inputFiles()) * is_shuffled
        if node.nodeName().endswith("Exchange"):
            is_shuffled = node.nodeName() == "Exchange"
        children = map(node.children().apply, range(node.children().size()))
        return [
            file
            for child in children
            for file in find_shuffled_files(child, is_shuffled)
        ]

    orders_df = lake.read(ORDERS.name)
    shuffled_files = find_shuffled_files(
        orders_df._jdf.queryExecution().executedPlan().executedPlan()
    )
    assert shuffled_files and not any(
        base_part.folder in file for file in shuffled_files
    )
    assert_rows_equal(orders_df, current_rows(table))


def test_totals_are_semi_joined_before_ranking(spark, tmp_path):
    deltas_df = create_df(
        spark, [(None, 1), (1, 1), (2, 1)], "owner bigint, weight int"
    )
    for batch_df in (deltas_df, deltas_df.limit(2)):
        with Lake(spark, str(tmp_path)).transaction() as tx:
            written_df = add_to_totals(tx, "totals", batch_df, "owner", lit(5))
    filtered_df = tx.read("totals", among=written_df.select("owner"))
    assert re.search(
        r"(?s)Exchange hashpartitioning.*LeftSemi", get_physical_plan(filtered_df)
    )
    assert_rows_equal(filtered_df, [(None, 2, 10), (1, 2, 10)])


def test_mart_writes_only_changed_rows(spark, tmp_path):
    def make_name_update(lsn, name):
        change = dict(
            lsn=lsn, id=1, op="u", name=name, updated_at=datetime(2025, 3, lsn)
        )
        return create_arrow_table([change], CUSTOMERS.log_schema)

    def apply_and_get_written_rows(change):
        write_parquet_atomically(change, tmp_path / "customer_log.parquet")
        maintain_order_mart(*map(shop.live_history, TABLES), lake).awaitTermination()
        version = lake.version()
        return version.stored(MART_TABLE, version.parts(MART_TABLE)[-1:]).select(
            "id", "customer_name"
        )

    orders = [{"id": order_id, "customer_id": order_id % 2} for order_id in range(4)]
    snapshots = [[{"id": 1, "name": "old"}], orders, []]
    tables = {
        f"shop_{t.name}": create_arrow_table(rows, t.row_schema)
        for t, rows in zip(TABLES, snapshots)
    }
    logs = {
        log: create_arrow_table([], spec.log_schema)
        for log, spec in LOGS.items()
        if spec != CUSTOMERS
    }
    shop = ShopData(spark, write_tables(tables | logs, tmp_path))
    lake = Lake(spark, f"{tmp_path}/lake")
    assert_rows_equal(apply_and_get_written_rows(make_name_update(5, "old")), [])
    assert_rows_equal(apply_and_get_written_rows(make_name_update(4, "stale")), [])
    assert_rows_equal(
        apply_and_get_written_rows(make_name_update(6, "new")), [(1, "new"), (3, "new")]
    )
    assert_rows_equal(apply_and_get_written_rows(make_name_update(6, "new")), [])


def test_compacted_mirror_is_read_without_shuffle(spark, odd_dir, tmp_path):
    lake = Lake(spark, str(tmp_path))
    table = ShopData(spark, odd_dir).history(ORDERS)
    with lake.transaction() as tx:
        seed_mirror(tx, ORDERS, table.snapshot)
        merge_changes(tx, ORDERS, table.log)
    compact_files(lake, ORDERS.name)
    assert count_shuffles(get_physical_plan(lake.read(ORDERS.name))) == 0
    assert_rows_equal(lake.read(ORDERS.name), lake.read(ORDERS.name, version=0))


def test_broadcasts_only_within_row_threshold(spark):
    def get_join_plan(max_rows: int) -> str:
        return get_physical_plan(
            spark.range(10**9).join(
                broadcast_if_small(spark.range(10**8), max_rows), "id"
            )
        )

    assert "Broadcast" in get_join_plan(MAX_BROADCAST_ROWS)
    assert "Broadcast" not in get_join_plan(MAX_BROADCAST_ROWS + 1)


@pytest.mark.parametrize("row_groups", [1, 200])
def test_repartitions_only_when_scan_underutilizes_cores(spark, tmp_path, row_groups):
    cores = spark.sparkContext.defaultParallelism
    path = f"{tmp_path}/noise.parquet"
    random_table = pa.table(
        {"id": np.random.default_rng(0).integers(2**62, size=cores * 600_000)}
    )
    pq.write_table(
        random_table, path, row_group_size=random_table.num_rows // row_groups
    )
    df = repartition_for_parallelism(spark.read.parquet(path), path, "id")
    assert count_shuffles(get_physical_plan(df)) == (row_groups == 1 and cores > 1)
    assert df.select(spark_partition_id()).distinct().count() > cores / 2
