"""Tests for schemaless parsing of raw events. The malformed bodies here are synthetic."""

import itertools
import json
import time

import pytest
from pyspark.sql.functions import col

from rowtide.functions.json_values import as_integer, as_text
from rowtide.operators import events
from rowtide.operators.screening import recover
from rowtide.plans.catalog import get_all_queries
from rowtide.plans.data import CLOCK_MS, ShopData
from rowtide.plans.events import queries
from rowtide.plans.publishing.queries import change_stream_scan, exactly_once_delivery
from rowtide.sources.tables import FEED_SCHEMA
from tests.odd_shop import write_tables
from tests.support import (
    MALFORMED,
    assert_rows_equal,
    data_dir,
    create_df,
    identity_of,
    get_nested_field,
    parse_body,
    collect_rows,
    read_table_rows,
    create_arrow_table,
)

# Each case pairs an input body with its expected (operation, table, row images).
SIMPLIFICATION_CASES = [
    (
        '{"op":"c","source":{"table":"t"},"before":null,"after":{"id":1}}',
        ("c", "t", ',"before":null,"after":{"id":1}'),
    ),
    (
        '{"op":"d","source":{"table":"t"},"before":{"id":1}}',
        ("d", "t", ',"before":{"id":1}'),
    ),
    ('{"op":"x","source":{}}', ("x", "unknown", "")),
    ("{}", ("unknown", "unknown", "")),
    ('{"op":null,"source":{"table":null}}', ("null", "null", "")),
    ('{"op":7,"source":"x"}', ("7", "unknown", "")),
    ('{"op":7.0,"source":{"table":-2.5}}', ("7.0", "-2.5", "")),
    ('{"op":true,"source":null}', ("true", "unknown", "")),
    ('{"op":{"a":1},"source":{"table":[1]}}', ("", "", "")),
    ('{"OP":"c","Source":{"table":"t"}}', ("unknown", "unknown", "")),
    ('{"payload":{"op":"c"}}', ("unknown", "unknown", "")),
    ('[{"op":"c"}]', ("unknown", "unknown", "")),
    ("null", ("unknown", "unknown", "")),
    ('{"op":"c"} junk', ("c", "unknown", "")),
]
UNPARSABLE_BODIES = [
    None,
    "",
    " ",
    '{"op":"c"',
    "{'op':'c'}",
    '{"op":"c",}',
    '{"a":{"b":1,"b":1}}',
]

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def records(spark, bodies):
    return create_df(spark, list(enumerate(bodies)), "record_id bigint, body string")


@pytest.fixture(scope="module", params=["odd", "sample"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir("sf0.01")


@pytest.fixture(scope="module")
def parsed(folder):
    """Return the change feed's bodies parsed in Python, keyed by record ID."""
    return {
        row["record_id"]: parse_body(row["body"])
        for row in read_table_rows(folder, "change_feed")
    }


def pair_with_parsed_values(result_df, parsed):
    """Assert there is one result row per record, then pair each row with its parsed body."""
    rows = collect_rows(result_df)
    assert sorted(row["record_id"] for row in rows) == sorted(parsed)
    return [(row, parsed[row["record_id"]]) for row in rows]


def get_row_images(event):
    fields = event if isinstance(event, dict) else {}
    return {side: fields[side] for side in ("before", "after") if side in fields}


def test_simplification_distinguishes_missing_and_null_fields(spark):
    bodies = [body for body, _ in SIMPLIFICATION_CASES] + UNPARSABLE_BODIES
    simplified_df = events.with_simplified_event(records(spark, bodies), clock_ms=5)
    expected_lines = [
        f'{{"operation":"{operation}","table":"{table}","timestamp":5{images}}}'
        for _, (operation, table, images) in SIMPLIFICATION_CASES
    ]
    result_df = simplified_df.select("record_id", events.simplified_event_json())
    assert_rows_equal(
        result_df, enumerate(expected_lines + ["null"] * len(UNPARSABLE_BODIES))
    )


def test_json_values_are_read_without_type_coercion(spark):
    strings = {'"7"': "7", '""': "", '"true"': "true", '"\\u00e9\\n"': "é\n"}
    integers = {"7": 7, "-0": 0, "-9223372036854775808": -(2**63)}
    bodies = [
        *strings,
        *integers,
        "7.0",
        "7e0",
        "9223372036854775808",
        "true",
        "null",
        "[7]",
        "{}",
    ]
    event = col("event")
    result_df = events.parse_records(records(spark, bodies)).select(
        "body", as_text(event), as_integer(event)
    )
    assert_rows_equal(
        result_df, [(body, strings.get(body), integers.get(body)) for body in bodies]
    )


def test_timestamp_defaults_to_current_time(spark):
    start_time = time.time()
    timestamp_ms = (
        events.with_simplified_event(records(spark, ["{}"]))
        .select("simplified.timestamp")
        .first()[0]
    )
    assert start_time - 1 <= timestamp_ms / 1000 <= time.time()


@pytest.mark.parametrize(
    ("schemas", "tables", "kept"),
    [
        ("public", "public.orders", {"public.orders", "PUBLIC.Orders"}),
        (
            "public,audit",
            ".*[.]orders",
            {"public.orders", "PUBLIC.Orders", "audit.orders"},
        ),
        ("public, audit", ".*[.]orders", {"public.orders", "PUBLIC.Orders"}),
        ("public", "x|public.orders_old", {"public.orders_old"}),
    ],
)
def test_allowlists_match_full_names_without_trimming(spark, schemas, tables, kept):
    names = ["public.orders", "PUBLIC.Orders", "public.orders_old", "audit.orders"]
    names += ["public.orders\\n", "republic.orders"]
    bodies = [
        '{{"source":{{"schema":"{}","table":"{}"}}}}'.format(*n.split("."))
        for n in names
    ]
    allowed_df = events.filter_allowed_records(records(spark, bodies), schemas, tables)
    assert {
        names[row.record_id] for row in allowed_df.select("record_id").collect()
    } == kept


def test_jobs_handle_int64_boundary_values(spark, tmp_path):
    def build_body(number):
        row = {"id": number, "order_date": number, "total_amount": "1.00", "status": ""}
        source = {"schema": "public", "table": "orders", "lsn": number, "ts_ms": number}
        return json.dumps({"after": row, "source": source, "op": "c", "ts_ms": ~number})

    position = {"topic": "t", "shard": 0, "shard_offset": 0}
    bodies = enumerate([build_body(2**63 - 1), build_body(-(2**63))])
    feed = create_arrow_table(
        [{"record_id": n, **position, "body": body} for n, body in bodies], FEED_SCHEMA
    )
    folder = write_tables({"change_feed": feed}, tmp_path)
    expected_counts = {
        "relay_events": 2,
        "lake_write": 2,
        "change_metrics": 2,
        "monotonic_watermark": 1,
    }
    assert {
        name: len(get_all_queries()[name](spark, folder).collect())
        for name in expected_counts
    } == expected_counts


def test_column_pruning_preserves_event_key_values(spark, odd_dir):
    events_df = events.extract_change_events(ShopData(spark, odd_dir).feed())
    full_keys = collect_rows(events_df.select(*events.EVENT_KEY_COLUMNS))
    for columns in itertools.combinations(events.EVENT_KEY_COLUMNS, 3):
        assert_rows_equal(
            events_df.select(*columns),
            [[row[name] for name in columns] for row in full_keys],
        )


def test_bodies_are_classified_and_minified_losslessly(spark, folder, parsed):
    for row, value in pair_with_parsed_values(
        queries.parse_events(spark, folder), parsed
    ):
        json_type = (
            "malformed"
            if value is MALFORMED
            else JSON_TYPE_NAMES.get(type(value), "number")
        )
        assert row["json_kind"] == json_type
        assert row["member_count"] == (len(value) if json_type == "object" else None)
        assert parse_body(row["compact_json"]) == (
            None if value is MALFORMED else value
        )
        assert "\n" not in row["compact_json"]


def test_event_serialization_round_trips(spark, folder, parsed):
    for row, value in pair_with_parsed_values(
        queries.serialize_events(spark, folder), parsed
    ):
        assert parse_body(row["line"]) == (None if value is MALFORMED else value)


@pytest.mark.parametrize(
    ("query", "sides"),
    [
        (queries.after_images, ["after"]),
        (queries.before_images, ["before"]),
        (queries.simplify_events, ["before", "after"]),
    ],
)
def test_extracts_complete_row_images(spark, folder, parsed, query, sides):
    for row, value in pair_with_parsed_values(query(spark, folder), parsed):
        actual = {
            side: parse_body(row[f"{side}_json"])
            for side in sides
            if row[f"{side}_json"]
        }
        assert actual == {
            side: image
            for side, image in get_row_images(value).items()
            if side in sides
        }


def test_exported_lines_contain_metadata_and_row_images_in_order(spark, folder, parsed):
    for row, value in pair_with_parsed_values(
        queries.export_simplified_events(spark, folder), parsed
    ):
        if value is MALFORMED:
            assert list(row.values())[1:] == [None, None, None, None, "null"]
            continue
        images = get_row_images(value)
        metadata = {
            "operation": row["operation"],
            "table": row["table_name"],
            "timestamp": CLOCK_MS,
        }
        assert list(parse_body(row["line"]).items()) == list(
            (metadata | images).items()
        )
        assert (row["has_before"], row["has_after"]) == (
            "before" in images,
            "after" in images,
        )


def test_each_change_is_delivered_exactly_once_with_a_source_body(
    spark, folder, parsed
):
    delivered = collect_rows(exactly_once_delivery(spark, folder))
    event_keys = [
        tuple(row[name] for name in events.EVENT_KEY_COLUMNS) for row in delivered
    ]
    assert_rows_equal(event_keys, set(map(identity_of, parsed.values())) - {None})
    assert event_keys == [identity_of(parse_body(row["body"])) for row in delivered]
    source_bodies = {row["body"] for row in read_table_rows(folder, "change_feed")}
    assert {row["body"] for row in delivered} <= source_bodies


def test_wrapped_and_double_encoded_events_are_recovered(spark, folder, parsed):
    seen_keys = set(map(identity_of, parsed.values()))
    expected = []
    for record_id, value in parsed.items():
        is_string = isinstance(value, str)
        inner_key = identity_of(
            parse_body(value) if is_string else get_nested_field(value, "payload")
        )
        if inner_key and not identity_of(value):
            repair = "decoded" if is_string else "unwrapped"
            expected.append((record_id, repair, *inner_key, inner_key in seen_keys))
    assert expected
    assert_rows_equal(queries.dead_letter_replay(spark, folder), expected)


def test_unwrapping_does_not_coerce_decimals_to_integers(spark):
    source = {"schema": "public", "table": "orders", "lsn": 1, "ts_ms": 1}
    wrapped = [
        {"payload": {"op": "c", "source": source, "after": {"id": key}}}
        for key in (7, 7.0)
    ]
    recovered_df = recover(records(spark, map(json.dumps, wrapped)))
    assert_rows_equal(recovered_df.select("record_id", "id"), [(0, 7)])


def test_recovered_event_preserves_raw_json(spark):
    source = '"source":{"schema":"public","table":"t","lsn":1,"ts_ms":1}'
    event = f'{{"op":"c",{source},"after":{{"id":7,"quantity":7.0,"payload":"}}"}}}}'
    wrapped = f'{{"schema":{{"payload":1}}, "p\\u0061yload" : {event}}} {{"payload":2}}'
    assert_rows_equal(recover(records(spark, [wrapped])).select("body"), [(event,)])


def test_preserves_values_not_representable_as_variant(spark):
    values = [
        "1234567890" * 4 + "12",
        "1e999",
        "-1.5E-999",
        '"\\ud800"',
        f"0.{'0' * 40}1",
    ]
    values.append('[1e999,{"after":"' + '\\" ]' * 20_000 + '"}]')
    template = '{ "x": {"after": 0},\n"after" : {"v": VALUE}, "before": VALUE } junk'
    bodies = [template.replace("VALUE", value) for value in values]
    simplified_df = events.with_simplified_event(
        records(spark, bodies + values), clock_ms=5
    )
    rows = simplified_df.select(
        "body", events.compact_body(), events.simplified_event_json()
    ).collect()
    for body, compact_json, line in rows:
        assert (
            parse_body(compact_json) == parse_body(body)
            and "\n" not in compact_json + line
        )
        assert get_row_images(parse_body(line)) == get_row_images(parse_body(body))


def test_streaming_and_batch_headers_match(spark, odd_dir):
    batch_df = events.scan_headers(ShopData(spark, odd_dir).feed())
    assert_rows_equal(change_stream_scan(spark, odd_dir), batch_df)
