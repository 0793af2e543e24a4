"""Test serialization and deserialization between typed changes and JSON events."""

import json
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StringType, StructType

from rowtide.functions.times import from_micros, timestamp_ntz_lit, to_micros
from rowtide.model import ColumnSpec, TableHistory, TableSpec, old, snapshot_to_changes
from rowtide.operators import mutations
from rowtide.operators.constraints import TableDump
from rowtide.operators.envelope import encode_events, rebuild_from_events, typed_changes
from rowtide.operators.frames import union_all
from rowtide.operators.screening import validate_records
from rowtide.operators.state import current_rows, rows_as_of
from rowtide.plans.data import ShopData
from rowtide.shop import CUSTOMERS, ORDERS, TABLES
from tests.support import assert_rows_equal, data_dir, create_df

SAMPLE_VALUES_BY_TYPE = {
    "tinyint": -128,
    "int": 2**31 - 1,
    "double": 0.1,
    "boolean": False,
    "string": 'a"\\\n😀',
    "binary": b"\x00\xff",
    "decimal(38,10)": Decimal("-0.0000000001"),
    "decimal(5,0)": Decimal("12345"),
    "decimal(2,2)": Decimal("0.50"),
    "date": date(1969, 7, 20),
    "timestamp": datetime(2025, 3, 9, 7, 30, tzinfo=timezone.utc),
    "timestamp_ntz": datetime(2025, 3, 9, 2, 30, 0, 1),
    "array<int>": [1, None],
    "struct<a: string>": {"a": "b"},
}


def as_records(encoded):
    return encoded.select(col("lsn").alias("record_id"), "body")


def test_events_serialize_to_exact_json(spark):
    header = {"id": 7, "tx_id": 3, "ts_ms": 10, "capture_ms": 11, "has_old": False}
    row = {
        "order_date": datetime(2024, 1, 1),
        "total_amount": Decimal("100.50"),
        "status": "新/\t",
    }
    changes = [{"lsn": 1, "op": "c", **header, **row}, {"lsn": 2, "op": "d", **header}]
    encoded = encode_events(create_df(spark, changes, ORDERS.log_schema), ORDERS)

    def format_metadata(lsn: int, op: str) -> str:
        return (
            f'"source":{{"db":"postgres","schema":"public","table":"orders","lsn":{lsn},"txId":3,'
            f'"ts_ms":10,"snapshot":"false"}},"op":"{op}","ts_ms":11,"transaction":null}}'
        )

    assert [row.body for row in encoded.orderBy("lsn").collect()] == [
        '{"before":null,"after":{"id":7,"customer_id":null,"order_date":1704067200000000,'
        '"total_amount":"100.50","status":"新/\\t"},' + format_metadata(1, "c"),
        '{"before":{"id":7,"customer_id":null,"order_date":null,"total_amount":null,"status":null},'
        '"after":null,' + format_metadata(2, "d"),
    ]


def test_all_column_types_round_trip(spark):
    row = {f"c{i}": value for i, value in enumerate(SAMPLE_VALUES_BY_TYPE.values())}
    schema = StructType.fromDDL(
        ", ".join(
            f"{name} {data_type}" for name, data_type in zip(row, SAMPLE_VALUES_BY_TYPE)
        )
    )
    columns = [ColumnSpec(field.name, field.dataType) for field in schema]
    spec = TableSpec("samples", (ColumnSpec("code", LongType()), *columns), key="code")
    header = {"code": 1, "op": "u", "ts_ms": 0, "has_old": True}
    before_image = {old(name): value for name, value in row.items()}
    changes = [{"lsn": 1, **header, **row}, {"lsn": 2, **header, **before_image}]
    log = create_df(spark, changes, spec.log_schema)

    records = as_records(encode_events(log, spec))
    compared_columns = ["lsn", *spec.names, *before_image]
    assert_rows_equal(
        typed_changes(records, spec).select(compared_columns),
        log.select(compared_columns),
    )
    assert_rows_equal(
        validate_records(records, [spec]).select("reason"), [(None,), (None,)]
    )


@pytest.mark.parametrize("micros", [-(2**62), -1, 1741487400000000, 2**62])
def test_microseconds_round_trip_exactly(spark, micros):
    round_tripped = to_micros(from_micros(col("id")))
    assert spark.range(micros, micros + 1).select(round_tripped).first()[0] == micros


@pytest.mark.parametrize("spec", TABLES, ids=lambda spec: spec.name)
def test_replaying_events_rebuilds_source_table(spark, spec):
    history = ShopData(spark, data_dir("sf0.001")).history(spec)
    snapshot_events = encode_events(
        snapshot_to_changes(history.snapshot, spec, 0), spec, snapshot=True
    )
    records = as_records(snapshot_events.unionByName(encode_events(history.log, spec)))
    rebuilt = rebuild_from_events(typed_changes(records, spec), spec)
    assert_rows_equal(rebuilt, current_rows(history).drop("last_lsn"))


def test_customer_insert_update_and_delete_round_trip(spark):
    seeded_at, inserted_at, updated_at = (datetime(2024, 1, day) for day in (1, 2, 3))
    seed_df = create_df(
        spark,
        [(5, "王五", "five@example.com", seeded_at, seeded_at)],
        CUSTOMERS.row_schema,
    )
    staged_df = create_df(
        spark, [(1, "新", "new@example.com")], "line_no long, name string, email string"
    )
    is_new = col("email") == "new@example.com"

    inserted = mutations.insert_rows(
        seed_df, TableDump(CUSTOMERS, staged_df), inserted_at
    )
    updated = mutations.update_rows(
        inserted, CUSTOMERS, is_new, {"name": lit("改")}, updated_at
    )
    deleted = mutations.delete_rows([(CUSTOMERS, updated)], is_new)["customers"]
    log = union_all(
        CUSTOMERS.as_log(changes, lsn=lit(step), ts_ms=lit(step))
        for step, changes in enumerate([inserted, updated, deleted], start=1)
    )

    decoded = typed_changes(as_records(encode_events(log, CUSTOMERS)), CUSTOMERS)
    assert_rows_equal(
        decoded.select("op", "id", "name", "created_at", "updated_at", "old_name"),
        [
            ("c", 6, "新", inserted_at, inserted_at, None),
            ("u", 6, "改", inserted_at, updated_at, "新"),
            ("d", 6, None, None, None, "改"),
        ],
    )
    history = TableHistory(CUSTOMERS, seed_df, log)
    assert (
        rows_as_of(history, 2)
        .where(col("updated_at") == timestamp_ntz_lit(updated_at))
        .count()
        == 1
    )
    assert_rows_equal(current_rows(history).drop("last_lsn"), seed_df)


def test_update_rejects_non_value_columns(spark):
    orders_df = create_df(spark, [], ORDERS.row_schema)
    with pytest.raises(ValueError, match="not value columns"):
        mutations.update_rows(
            orders_df, ORDERS, lit(True), {"id": lit(1)}, datetime(2025, 1, 1)
        )


def test_table_spec_loads_from_json():
    spec_json = """{"name": "notes", "key": "no", "columns": [
        {"name": "no", "type": "long"}, {"name": "text", "type": "string", "max_length": 9}]}"""
    columns = ColumnSpec("no", LongType()), ColumnSpec(
        "text", StringType(), max_length=9
    )
    assert TableSpec.from_dict(json.loads(spec_json)) == TableSpec(
        "notes", columns, key="no"
    )


@pytest.mark.parametrize(
    ("names", "problem"), [(["no"], "no key"), (["id", "LSN"], "twice")]
)
def test_rejects_invalid_table_spec(names, problem):
    with pytest.raises(ValueError, match=problem):
        TableSpec("notes", tuple(ColumnSpec(name, LongType()) for name in names))
