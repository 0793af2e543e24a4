"""A small shop dataset of edge cases: nulls, ties, duplicates, extreme values and hot keys.

All names, addresses and corrupt events are synthetic test data. Values are drawn from
small pools with a fixed seed, so collisions are frequent and the data is deterministic.
"""

import json
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from rowtide.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from rowtide.model import TableSpec, old
from rowtide.plans.data import SNAPSHOT_MS
from rowtide.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, TABLES
from rowtide.sources.tables import FEED_SCHEMA, REQUEST_SCHEMA
from tests.support import create_arrow_table

IDS = [-7, 0, *range(1, 38), 2**31, 2**53 + 1]
HOT_KEY_ID = 1
LOGS = {"customer_log": CUSTOMERS, "order_log": ORDERS, "order_item_log": ORDER_ITEMS}

# The ligature sorts before the emoji by code point, but after it in UTF-16.
_LIGATURE = "\N{LATIN SMALL LIGATURE FI}"
_ACCENT = "\N{COMBINING ACUTE ACCENT}"
_NAMES = [
    "Ann",
    " Ann ",
    "ann",
    "",
    "张三",
    "é",
    f"e{_ACCENT}",
    'a"b\\c\t\n\x01',
    "😀" * 100,
]
_EMAILS = [f"u{n}@example.com" for n in range(70)] + [
    "U1@example.com",
    " u2@example.com ",
    "",
    " ",
]
_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 1, 31, 23, 59, 59, 999_999),
    datetime(2025, 2, 1),
    # This local time does not exist in the test session's time zone (DST gap).
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 15),
]
_AMOUNTS = [
    Decimal(text) for text in ("0.00", "-3.50", "10.00", "20.00", "99999999.99")
]
_COLUMN_VALUES = {
    "name": _NAMES,
    "email": _EMAILS,
    "created_at": _TIMES,
    "updated_at": _TIMES,
    "customer_id": [*IDS, 999] + [HOT_KEY_ID] * 20,
    "order_date": _TIMES,
    "total_amount": _AMOUNTS,
    "status": [
        "PENDING",
        "PENDING",
        "COMPLETED",
        "COMPLETED",
        "CANCELLED",
        "pending ",
        "",
    ],
    "order_id": [*IDS[:24], 999] + [HOT_KEY_ID] * 12,
    "product_name": ["lamp", _LIGATURE, "😀"],
    "quantity": [-1, 0, 1, 2, 2**31 - 1],
    "price": _AMOUNTS,
}
_AMOUNT_TEXTS = [
    "10",
    " 20.00 ",
    "+0.005",
    "-0.004",
    "99999999.994",
    "0" * 45 + "10",
] * 4 + [
    *("99999999.995", "1e3", ".5", "5.", "1,5", "\t1", "1\n", "٣", "NaN", "", "9" * 45)
]
_UNVALIDATED_VALUES = {
    **_COLUMN_VALUES,
    "id": IDS + [None] * 20,
    "name": [*_NAMES, "😀" * 101],
    "email": [*_EMAILS[40:], "x" * 101] + ["none@example.com"] * 10,
    "status": [*_COLUMN_VALUES["status"], "s" * 20, "s" * 21],
    "total_amount": _AMOUNT_TEXTS,
    "price": _AMOUNT_TEXTS,
    "quantity": [0, 1, 1, 2, 2, -(2**31), 2**31],
}
_INVALID_FIELD_VALUES = [
    None,
    "7",
    7,
    7.5,
    True,
    [],
    {"id": 1},
    2**63,
    "123456789.00",
    "1.5",
    "R",
]
_EDGE_CASE_BODIES = [
    *(
        None,
        "",
        " \n",
        "null",
        "false",
        "12",
        '"text"',
        "{}",
        "[]",
        "ping",
        '{"op":"c",}',
    ),
    *(
        '{"op":"c","op":"c"}',
        '{"payload":null}',
        '{"op":NaN}',
        '{"OP":"c","Source":{"table":"t"}}',
    ),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, pa.Table]:
    """Generate all tables for a data folder, keyed by table name."""
    rng = Random(seed)
    snapshots = {spec.name: _snapshot(rng, spec) for spec in TABLES}
    replica = rng.choices(snapshots["orders"], k=30) + _snapshot(rng, ORDERS)[:10]
    return {
        **{
            f"shop_{s.name}": create_arrow_table(snapshots[s.name], s.row_schema)
            for s in TABLES
        },
        **{
            name: create_arrow_table(_log(rng, spec), spec.log_schema)
            for name, spec in LOGS.items()
        },
        "replica_orders": create_arrow_table(
            replica + [{"id": HOT_KEY_ID}] * 20, ORDERS.row_schema
        ),
        "change_feed": create_arrow_table(_feed(rng), FEED_SCHEMA),
        "customer_requests": create_arrow_table(
            _generate_requests(rng), REQUEST_SCHEMA
        ),
        "staged_customers": _generate_dump(
            rng, "name string, email string, created_at timestamp_ntz"
        ),
        "staged_orders": _generate_dump(
            rng, "customer_id bigint, total_amount string, status string"
        ),
        "staged_order_items": _generate_dump(
            rng, "order_id bigint, product_name string, quantity bigint, price string"
        ),
        **_build_wholesale_tables(),
    }


def write_tables(tables: dict[str, pa.Table], folder: Path) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _row(rng: Random, spec: TableSpec, checked: bool = False) -> dict[str, Any]:
    def sample_value(name: str, required: bool) -> Any:
        is_null = rng.random() < 0.1 and not (checked and required)
        return None if is_null else rng.choice(_COLUMN_VALUES[name])

    return {
        column.name: sample_value(column.name, column.required)
        for column in spec.values
    }


def _snapshot(rng: Random, spec: TableSpec) -> list[dict[str, Any]]:
    keys = [*rng.sample(IDS, 30), *(range(1000, 1150) if spec is ORDER_ITEMS else ())]
    rows = [{"id": key, **_row(rng, spec, checked=True)} for key in keys]
    if spec is CUSTOMERS:
        return [
            {**row, "email": email} for row, email in zip(rows, rng.sample(_EMAILS, 30))
        ]
    return rows


def _key(rng: Random) -> int:
    return HOT_KEY_ID if rng.random() < 1 / 3 else rng.choice(IDS)


def _generate_commit_ms(rng: Random) -> int:
    """Generate a commit timestamp within one millisecond of a window or cutoff boundary."""
    day = rng.choice([*range(28), 7, 11, 14, 14, 21])
    offset_ms = rng.choice([0, 0, 30 * MINUTE_MS, HOUR_MS, 90 * MINUTE_MS])
    return SNAPSHOT_MS + day * DAY_MS + offset_ms + rng.choice([-1, 0, 0, 1])


def _log(rng: Random, spec: TableSpec) -> list[dict[str, Any]]:
    rows, last_values, chain_key = [], {}, 100
    for lsn in range(-6, 500, 3):
        first_key, second_key, third_key = rng.sample(IDS, 3)
        scenario = rng.choices(["single", "move", "chain", "bulk"], [12, 1, 1, 1])[0]
        operations = {
            "single": [(_key(rng), rng.choice("cccuuuuudrx"))],
            "move": [(first_key, "d"), (second_key, "c")],
            "chain": [(chain_key, "d"), (chain_key + 1, "c")],
            "bulk": [
                (first_key, "c"),
                (second_key, "c"),
                (third_key, rng.choice("cd")),
            ],
        }[scenario]
        chain_key += scenario == "chain"
        ts_ms = _generate_commit_ms(rng)
        for key, op in operations:
            previous_values = last_values.get(key) or _row(rng, spec)
            values = {} if op == "d" else rng.choice([previous_values, _row(rng, spec)])
            has_old = op != "c" and rng.random() < 0.5
            header = {
                "lsn": lsn,
                "id": key,
                "op": op,
                "tx_id": lsn // 40,
                "has_old": has_old,
            }
            timestamps = {
                "ts_ms": ts_ms,
                "capture_ms": ts_ms + rng.choice([-5, 0, 0, 9, 3 * DAY_MS]),
            }
            before_image = {
                old(name): value for name, value in previous_values.items() if has_old
            }
            rows += [{**header, **timestamps, **values, **before_image}] * rng.choice(
                [1, 1, 1, 1, 2, 3]
            )
            last_values[key] = values
    rows += [rows[50]] * 40
    rng.shuffle(rows)
    return rows


def _carried(value: Any) -> Any:
    if isinstance(value, datetime):
        return (value - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    return str(value) if isinstance(value, Decimal) else value


def _generate_event(rng: Random, lsn: int) -> dict[str, Any]:
    spec = rng.choice([*TABLES, ORDERS])
    key = _key(rng)
    op = rng.choice("rcuud")

    def generate_row_image() -> dict[str, Any]:
        extra_fields = rng.choice(
            [{}, {}, {"coupon_code": "A"}, {"Tier": {"op": "d", "n": [1.5]}}]
        )
        values = _row(rng, spec, checked=True)
        return {
            "id": key,
            **{name: _carried(value) for name, value in values.items()},
            **extra_fields,
        }

    schema = rng.choices(["public", "PUBLIC", "audit", "public_copy"], [20, 1, 1, 1])[0]
    table = rng.choices([spec.name, "Orders", "orders_old", "orders\n"], [20, 1, 1, 1])[
        0
    ]
    ts_ms = _generate_commit_ms(rng)
    return {
        "before": generate_row_image() if op == "d" or rng.random() < 0.3 else None,
        "after": None if op == "d" else generate_row_image(),
        "source": {
            "schema": schema,
            "table": table,
            "lsn": lsn,
            "txId": lsn // 9,
            "ts_ms": ts_ms,
        },
        "op": op,
        "ts_ms": ts_ms + rng.choice([-5, 0, 9]),
    }


def _corrupt_event(rng: Random, event: dict[str, Any]) -> None:
    target = rng.choice([event, event["source"], event["after"] or event["before"]])
    field = rng.choice(list(target))
    if rng.random() < 0.2:
        del target[field]
    else:
        target[field] = rng.choice(_INVALID_FIELD_VALUES)


def _generate_bodies(rng: Random) -> Iterator[str | None]:
    yield from _EDGE_CASE_BODIES
    for lsn in range(400):
        event = _generate_event(rng, lsn)
        if rng.random() < 0.35:
            _corrupt_event(rng, event)
        text = json.dumps(event, separators=(",", ":"), ensure_ascii=False)
        variants = [
            json.dumps(event, indent=1, sort_keys=True),
            text.replace('"orders"', '"\\u006frders"').replace(
                '"op":"d"', '"op":"\\u0064"'
            ),
            f" {text} and more",
            text[:-9],
            text.replace('"', "'"),
            json.dumps(text),
            json.dumps({"payload": event}),
            json.dumps({"payload": text}),
            f"[{text}]",
        ]
        yield from rng.choices([text] * 25 + variants, k=rng.choice([1, 1, 1, 2, 3]))


def _feed(rng: Random) -> list[dict[str, Any]]:
    bodies = list(_generate_bodies(rng))
    rng.shuffle(bodies)
    return [
        {
            "record_id": 3 * i,
            "topic": rng.choices(
                ["postgresql_cdc", "POSTGRESQL_CDC", "audit"], [18, 1, 1]
            )[0],
            "shard": rng.choice([0, 0, 1, 5]),
            "shard_offset": rng.randrange(600),
            "landed_at": datetime(2025, 3, 22)
            + timedelta(microseconds=rng.randint(-2, 1)),
            "record_key": rng.choice([None, '{"id":1}']),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]


def _generate_requests(rng: Random) -> list[dict[str, Any]]:
    emails = [*_EMAILS[:12], *_EMAILS[-4:], None, "x" * 101] + ["busy@example.com"] * 9
    return [
        {
            "request_id": request_id,
            "requested_at": rng.choice(_TIMES),
            "verb": rng.choices(["insert", "update", "delete", "INSERT"], [6, 8, 4, 1])[
                0
            ],
            "email": rng.choice(emails),
            "name": rng.choice([*_UNVALIDATED_VALUES["name"], None]),
        }
        for request_id in rng.sample(range(-10, 900), 300)
    ]


def _generate_dump(rng: Random, columns_ddl: str) -> pa.Table:
    column_names = ["id", *(column.split()[0] for column in columns_ddl.split(","))]
    rows = [
        {"line_no": line_no}
        | {
            name: rng.choice(_UNVALIDATED_VALUES[name])
            for name in column_names
            if rng.random() > 0.05
        }
        for line_no in rng.sample(range(500), 90)
    ]
    return create_arrow_table(rows, f"line_no bigint, id bigint, {columns_ddl}")


def _build_wholesale_tables() -> dict[str, pa.Table]:
    amounts = [
        0.005,
        -0.004,
        -0.0,
        1.005,
        99999999.995,
        float("nan"),
        float("inf"),
        None,
    ]
    rows = list(enumerate(zip(amounts, [None, *_NAMES[2:]], [*_TIMES, None, None])))
    # Many events share a key and ID, with either identical or different properties.
    event_types = ["view", "View", "", None]
    props = ["{}", "é", "e\u0301", "", None]
    events = [
        (n % 7 - 1, [1, 2**40, None][n % 3], event_types[n % 4], props[n % 5])
        for n in range(150)
    ]
    return {
        "events": create_arrow_table(
            events + events[:9],
            "event_id bigint, user_id bigint, event_type string, props string",
        ),
        "customer": create_arrow_table(
            [(key, text, key or None, amount, text) for key, (amount, text, _) in rows],
            "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
            "c_mktsegment string",
        ),
        "orders": create_arrow_table(
            [
                (key, None, text, amount, timestamp, text)
                for key, (amount, text, timestamp) in rows
            ],
            "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
            "o_orderdate timestamp_ntz, o_orderpriority string",
        ),
    }
