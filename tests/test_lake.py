"""Tests for lake table commits, merges and maintenance."""

import shutil
from decimal import Decimal
from random import Random

import duckdb
import pytest
from pyspark.errors import UnsupportedOperationException
from pyspark.sql.functions import col, lit, nullif, pmod, xxhash64
from pyspark.sql.types import StructType

from rowtide.lake import (
    ExpiredVersionError,
    IncompatibleSchemaError,
    Lake,
    merge,
    upkeep,
)
from rowtide.lake.catalog import UPSERT_SQL, CatalogMirror
from rowtide.lake.dedup import insert_new_changes
from rowtide.lake.mirror import (
    changes_to_mirror_rows,
    merge_changes,
    seed_mirror,
    snapshot_to_mirror_rows,
)
from rowtide.lake.store import Transaction
from rowtide.operators.state import current_rows
from rowtide.plans.data import ShopData
from rowtide.plans.storage.queries import MIGRATED_ORDERS
from rowtide.shop import ORDERS
from rowtide.sources.tables import FEED_SCHEMA, stream_table
from rowtide.streaming.delivery import write_change_tables
from tests.support import (
    assert_rows_equal,
    to_multiset,
    create_df,
    write_parquet_atomically,
)

STATUSES = ORDERS.only("status")


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def append(lake, df, partition_by=None):
    with lake.transaction() as tx:
        tx.append("t", df, partition_by)


def list_data_files(folder):
    return sorted(folder.rglob("*.parquet"))


def test_transaction_commits_atomically(spark, lake):
    append(lake, spark.range(2))
    with lake.transaction() as tx:
        tx.append("t", spark.range(3))
        tx.append("other", spark.range(1))
        assert tx.read("t").count() == 5
        assert lake.read("t").count() == 2 and "other" not in lake.version().tables
    assert (lake.read("t").count(), lake.read("other").count()) == (5, 1)


def test_failed_transaction_rolls_back(spark, lake, tmp_path):
    append(lake, spark.range(2))
    files_before = list_data_files(tmp_path)
    with pytest.raises(SimulatedFailure), lake.transaction() as tx:
        tx.replace("t", tx.stage(spark.range(9)))
        raise SimulatedFailure
    assert lake.newest() == 0 and list_data_files(tmp_path) == files_before


def test_conflicting_concurrent_commit_is_rejected(spark, lake):
    with pytest.raises(FileExistsError), lake.transaction() as tx:
        tx.append("t", spark.range(9))
        append(Lake(spark, lake.path), spark.range(2))
    assert lake.read("t").count() == 2


def test_append_rejects_mismatched_schema_or_partitioning(spark, lake):
    append(lake, spark.range(2))
    with pytest.raises(IncompatibleSchemaError, match="from bigint to int"):
        append(lake, spark.range(2).select(col("id").cast("int")))
    with pytest.raises(ValueError, match="partitions by None"):
        append(lake, spark.range(2), "id")


def test_retained_versions_are_readable_after_deleting_unused_folders(spark, lake):
    for row_count in (1, 2, 3):
        with lake.transaction() as tx:
            tx.replace("t", spark.range(row_count))
    append(lake, spark.range(1))
    lake.expire(keep=2)
    unused_folders = lake.unused_folders()
    assert len(unused_folders) == 2
    for folder in unused_folders:
        shutil.rmtree(folder)

    assert [lake.read("t", version).count() for version in (2, 3)] == [3, 4]
    with pytest.raises(ExpiredVersionError, match="oldest kept is 2"):
        lake.read("t", 1)
    with pytest.raises(LookupError, match="no version 4"):
        lake.read("t", 4)


def test_merge_keeps_highest_lsn_across_batches_and_compactions(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_PARTS", 3)
    batches = [
        [(30, 1, "u", "newest"), (30, 2, "d", None), (30, 3, "d", None)],
        [(40, 3, "c", "back"), (50, 4, "d", None), (50, 5, "c", "moved")],
        [(35, 9, "d", None)],
        [(30, 3, "d", None)],
        [(20, 1, "u", "late"), (20, 2, "u", "late"), (20, 9, "c", "late")],
    ]
    with lake.transaction() as tx:
        snapshot = [(key, "seeded") for key in (1, 2, 3, 4, 6)]
        seed_mirror(tx, STATUSES, create_df(spark, snapshot, STATUSES.row_schema))
    for batch in batches:
        with lake.transaction() as tx:
            changes = create_df(
                spark, batch, "lsn bigint, id bigint, op string, status string"
            )
            merge_changes(tx, STATUSES, changes)
    expected = [
        (1, "newest", 30),
        (3, "back", 40),
        (5, "moved", 50),
        (6, "seeded", None),
    ]
    assert_rows_equal(lake.read("orders"), expected)
    assert len(lake.version().parts("orders")) <= 3


def test_deduplicates_across_batches_and_compactions(spark, lake, monkeypatch):
    monkeypatch.setattr(upkeep, "MAX_PARTS", 2)
    rng, seen = Random(0), set()
    for lsns in (range(10), range(20, 30), range(5, 25), [], range(-5, 40)):
        batch = [(lsn, rng.randrange(3)) for lsn in lsns for _ in range(3)]
        with lake.transaction() as tx:
            upkeep.compact_if_needed(tx)
            changes = create_df(spark, batch, "lsn bigint, id bigint")
            inserted_df = insert_new_changes(tx, "t", changes, ["id", "lsn"])
        assert_rows_equal(inserted_df, set(batch) - seen)
        seen.update(batch)
    assert_rows_equal(lake.read("t"), seen)
    assert len(lake.version().parts("t")) <= 2


def test_compaction_preserves_rows_and_tolerates_interruption(spark, lake, monkeypatch):
    df = spark.range(60, numPartitions=4).withColumn(
        "day", nullif(col("id") % 3, lit(0))
    )
    append(lake, df, "day")
    append(lake, df, "day")
    pre_compaction_df = lake.read("t")

    def simulate_failure(*_, **__):
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Transaction, "attach", simulate_failure)
        upkeep.compact_files(lake, "t")
    assert_rows_equal(
        upkeep.files_per_partition(lake.version(), "t"), [(None, 8), (1, 8), (2, 8)]
    )

    upkeep.compact_files(lake, "t")
    upkeep.compact_files(lake, "t")
    assert lake.newest() == 2
    assert_rows_equal(
        upkeep.files_per_partition(lake.version(), "t"), [(None, 1), (1, 1), (2, 1)]
    )
    assert_rows_equal(lake.read("t"), df.union(df))
    assert_rows_equal(pre_compaction_df, df.union(df))


def test_large_partition_is_compacted_into_multiple_files(spark, lake):
    append(
        lake,
        spark.range(80_000, numPartitions=16).select(xxhash64("id").alias("noise")),
    )
    total_bytes = sum(part.size for part in lake.version().parts("t"))
    upkeep.compact_files(lake, "t", target_bytes=total_bytes // 2 + 1)
    assert sum(part.files for part in lake.version().parts("t")) == 2
    assert lake.read("t").distinct().count() == 80_000


def test_schema_evolution_does_not_rewrite_files(spark, lake, tmp_path):
    append(lake, create_df(spark, [(1, Decimal("9.50"))], "n int, amount decimal(9,2)"))
    files_before = list_data_files(tmp_path)
    widened_schema = "n bigint, amount decimal(20,3), note string"
    upkeep.evolve_schema(lake, "t", StructType.fromDDL(widened_schema))
    assert list_data_files(tmp_path) == files_before

    new_row = (2**40, Decimal("123456789012.345"), "new")
    append(lake, create_df(spark, [new_row], widened_schema))
    assert_rows_equal(lake.read("t"), [(1, Decimal("9.5"), None), new_row])


def test_job_restart_with_widened_spec_evolves_table_schema(spark, odd, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake")
    for run_index, spec in enumerate([ORDERS, MIGRATED_ORDERS]):
        write_parquet_atomically(odd["change_feed"][run_index::2], tmp_path / "feed")
        records = stream_table(spark, f"{tmp_path}/feed", FEED_SCHEMA)
        write_change_tables(records, [spec], lake).awaitTermination()
    previous_df = lake.read("orders", lake.newest() - 1)
    evolved_df = lake.read("orders")
    assert dict(evolved_df.dtypes)["total_amount"] == "decimal(12,2)"
    assert not evolved_df.where("coupon_code = 'A'").isEmpty()
    assert not to_multiset(
        previous_df.withColumn("coupon_code", lit(None))
    ) - to_multiset(evolved_df)


@pytest.mark.parametrize(
    ("proposed", "problem"),
    [
        ("n int", "dropped"),
        ("n int, amount decimal(9,2), note string not null", "required"),
        ("n smallint, amount decimal(9,2)", "cannot change"),
        ("n int, amount decimal(9,3)", "cannot change"),
        ("n int, amount string", "cannot change"),
    ],
)
def test_incompatible_schema_evolution_is_rejected(spark, lake, proposed, problem):
    with lake.transaction() as tx:
        tx.declare("t", StructType.fromDDL("n int, amount decimal(9,2)"))
    with pytest.raises(IncompatibleSchemaError, match=problem):
        upkeep.evolve_schema(lake, "t", StructType.fromDDL(proposed))
    assert lake.newest() == 0


def test_catalog_upsert_sql_reproduces_current_rows(spark, odd_dir):
    """Run the statement in DuckDB, because Spark's built-in catalog does not support MERGE."""
    history = ShopData(spark, odd_dir).history(ORDERS)
    with duckdb.connect() as conn:
        conn.register(
            "seed", snapshot_to_mirror_rows(ORDERS, history.snapshot).toArrow()
        )
        conn.execute("CREATE TABLE mirror AS FROM seed")
        for remainder in (1, 0, 1):
            changes = history.log.where(pmod("lsn", lit(2)) == remainder)
            conn.register("changes", changes_to_mirror_rows(ORDERS, changes).toArrow())
            conn.execute(UPSERT_SQL.format(target="mirror", batch="changes", key="id"))
        current_rows_sql = (
            "SELECT * EXCLUDE (_sequence, _deleted) FROM mirror WHERE NOT _deleted"
        )
        assert_rows_equal(
            current_rows(history), conn.sql(current_rows_sql).to_arrow_table()
        )


def test_catalog_mirror_seeds_once_and_requires_merge_support(spark, odd_dir):
    history = ShopData(spark, odd_dir).history(ORDERS)
    mirror = CatalogMirror("mirror", ORDERS)
    mirror.seed(history.snapshot)
    mirror.seed(history.snapshot.limit(1))
    assert_rows_equal(mirror.read(spark).drop("last_lsn"), history.snapshot)
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        mirror.merge(history.log)
