"""End-to-end tests for every CLI command."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import json_tuple

from rowtide.cli import COMMANDS, main
from rowtide.lake import Lake
from rowtide.model import TableSpec
from rowtide.plans.catalog import (
    get_all_queries,
    get_equivalent_sql,
    with_shared_relations,
)
from rowtide.sources.topics import FolderTopic
from tests.odd_shop import write_tables
from tests.support import (
    assert_rows_equal,
    data_dir,
    identity_of,
    parse_body,
    run_concurrently,
    run_sql,
    create_arrow_table,
)

DATA_ARGS = "--data {data} --lake {work}/lake"
FEED_ARGS = "--feed {data}/change_feed.parquet"
LOG_ARGS = "--log {data}/order_log.parquet"
OUTPUT_PATH = "{work}/out"
FOLDER_OUTPUT_ARGS = "--data {data} --output {work}/out"
PII_ARGS = "--table customers --columns name email"

# Maps each command to its arguments, its output folder or lake tables, and a reference query name
# or SQL statement that returns the expected number of rows.
COMMAND_CASES = {
    "capture": (
        f"--data {{data}} --state {{work}}/state --to {OUTPUT_PATH}",
        "out",
        "capture_to_topic",
    ),
    "relay": (
        f"{FEED_ARGS} --state {{work}}/state --to {OUTPUT_PATH} --monitor {{work}}/lake",
        "out",
        "relay_events",
    ),
    "replay": (
        f"{FEED_ARGS} --output {OUTPUT_PATH} --group g",
        "out/topic-postgresql_cdc/group-g",
        "topic_replay",
    ),
    "fan-out": (
        f"{FEED_ARGS} --output {OUTPUT_PATH} --sinks archive",
        "out/archive",
        "FROM change_feed",
    ),
    "compact-topic": (
        f"{FEED_ARGS} --to {OUTPUT_PATH} --topic latest",
        "out",
        "keyed_compacted_topic",
    ),
    "dead-letters": (
        f"{FEED_ARGS} --output {OUTPUT_PATH}",
        "out/route=dead",
        "dead_letter",
    ),
    "load": (FOLDER_OUTPUT_ARGS, "out/judged/orders", "FROM staged_orders"),
    "load-changes": (f"{LOG_ARGS} --output {OUTPUT_PATH}", "out", "FROM order_log"),
    "query": (f"top_products {FOLDER_OUTPUT_ARGS}", "out", "top_products"),
    "report": (f"{FEED_ARGS} --output {OUTPUT_PATH}", "out", "order_analytics"),
    "headers": (f"{FEED_ARGS} --output {OUTPUT_PATH}", "out", "change_stream_scan"),
    "state": (
        f"{FOLDER_OUTPUT_ARGS} --at 2025-03-15T01:00+01:00",
        "out",
        "state_as_of",
    ),
    "compact-history": (
        f"{FOLDER_OUTPUT_ARGS} --horizon 2025-03-15",
        "out",
        "compact_history",
    ),
    "dimension": (f"{FOLDER_OUTPUT_ARGS} {PII_ARGS}", "out", "customer_history"),
    "purge": (f"{FOLDER_OUTPUT_ARGS} {PII_ARGS}", "out", "purge_deleted_customers"),
    "repair": (f"{DATA_ARGS} --output {OUTPUT_PATH}", "out", "repair_replica"),
    "recover": (
        f"{FEED_ARGS} --lake {{work}}/lake --to {OUTPUT_PATH}",
        "recovered quarantine",
        "FROM change_feed ANTI JOIN feed_events USING (record_id)",
    ),
    "requests": (
        f"{DATA_ARGS} --to {OUTPUT_PATH}",
        "outcomes",
        "FROM customer_requests",
    ),
    "deliver": (
        f"{FEED_ARGS} --lake {{work}}/lake",
        "events",
        "SELECT DISTINCT schema_name, table_name, id, lsn, op FROM feed_events",
    ),
    "lake-write": (
        f"{FEED_ARGS} --lake {{work}}/lake",
        "customers orders order_items",
        "lake_write",
    ),
    "replicate": (f"{FEED_ARGS} --lake {{work}}/lake", "quarantine", "dead_letter"),
    "sync": (
        f"{FEED_ARGS} --lake {{work}}/lake",
        "quarantine",
        "FROM change_feed ANTI JOIN feed_events USING (record_id)",
    ),
    "backfill": (
        f"{DATA_ARGS} --state {{work}}/state --to {OUTPUT_PATH} --tables public.orders --batch-rows 9",
        "consumed",
        "FROM shop_orders",
    ),
    "lake-merge": (
        f"--snapshot {{data}}/shop_orders.parquet {LOG_ARGS} --lake {{work}}/lake",
        "orders",
        "lake_merge",
    ),
    "versions": (DATA_ARGS, "orders", "lake_merge"),
    "mart": (DATA_ARGS, "order_mart", "maintain_order_mart"),
    "totals": (
        f"{DATA_ARGS} --by customer_id --top 100",
        "leaders",
        "live_top_customers",
    ),
    "enrich": (DATA_ARGS, "enriched_orders", "enrich_orders"),
    "match-items": (DATA_ARGS, "order_item_pairs", "order_item_stream_join"),
    "alerts": (DATA_ARGS, "stalled_orders", "stalled_orders"),
    "sessions": (
        f"{DATA_ARGS} --table customers",
        "sessions",
        "customer_change_sessions",
    ),
    "revenue": (DATA_ARGS, "windows", "sliding_order_revenue"),
    "metrics": (
        f"{FEED_ARGS} --lake {{work}}/lake",
        "change_metrics",
        "change_metrics",
    ),
    "window-counts": (
        f"{FOLDER_OUTPUT_ARGS} --width 1440 --lateness 0",
        "out",
        "SELECT DISTINCT ts_ms // 86400000 FROM order_log OFFSET 1",
    ),
}
TESTED_SEPARATELY = {
    *("peek", "verify", "export", "documents", "queries", "sql"),
    *("read", "commits", "compact", "expire", "sketch", "estimate", "train", "score"),
}


def run_command(spark, name: str, input_dir: str, work_dir: Path) -> None:
    args_template, outputs, reference_query = COMMAND_CASES[name]
    main([name, *args_template.format(data=input_dir, work=work_dir).split()])
    if outputs.startswith("out/") or outputs == "out":
        row_count = spark.read.parquet(
            f"{work_dir}/{outputs}", recursiveFileLookup=True
        ).count()
    else:
        row_count = sum(
            Lake(spark, f"{work_dir}/lake").read(table).count()
            for table in outputs.split()
        )
    query = get_all_queries().get(reference_query)
    sql = get_equivalent_sql(query) if query else with_shared_relations(reference_query)
    assert row_count == run_sql(sql, input_dir).num_rows


@pytest.fixture(scope="module")
def command_runs(spark, odd_dir, tmp_path_factory, request):
    root = tmp_path_factory.mktemp("commands")
    return run_concurrently(
        request, lambda name: run_command(spark, name, odd_dir, root / name)
    )


def test_all_commands_are_covered():
    names = {handler.__name__.replace("_", "-") for handler, _ in COMMANDS}
    assert names == set(COMMAND_CASES) | TESTED_SEPARATELY


def test_captures_custom_table_from_json_spec(spark, tmp_path, monkeypatch):
    columns = [{"name": "code", "type": "string"}, {"name": "stock", "type": "integer"}]
    spec_dict = {"name": "bins", "schema": "depot", "key": "code", "columns": columns}
    (tmp_path / "tables.json").write_text(json.dumps([spec_dict]))
    spec = TableSpec.from_dict(spec_dict)
    change = {"lsn": 4, "code": "A", "op": "d"}
    tables = {
        "shop_bins": create_arrow_table([("A", 3)], spec.row_schema),
        "bins_log": create_arrow_table([change, change], spec.log_schema),
    }
    monkeypatch.setenv("POSTGRES_SCHEMA", "depot")
    monkeypatch.setenv("KAFKA_TOPIC", "stock")
    path_args = f"--data {write_tables(tables, tmp_path)} --state {tmp_path}/state --to {tmp_path}/out"
    main(f"capture {path_args} --describe {tmp_path}/tables.json --tables .*".split())

    records = spark.read.parquet(f"{tmp_path}/out", recursiveFileLookup=True)
    assert_rows_equal(
        records.select("topic", json_tuple("body", "op", "before", "after")),
        [
            ("stock", "r", None, '{"code":"A","stock":3}'),
            ("stock", "d", '{"code":"A","stock":null}', None),
        ],
    )


def test_other_commands_accept_captured_topic_as_feed(spark, tmp_path, capsys):
    input_dir = data_dir("sf0.001")
    topic = f"{tmp_path}/topic"
    capture_args = (
        f"capture --data {input_dir} --state {tmp_path}/state --to {topic}".split()
    )
    main([*capture_args, "--tables", "public.orders"])
    with pytest.raises(SystemExit, match="does not match"):
        main(["verify", "--data", input_dir, "--feed", topic])
    main(capture_args)
    main(["verify", "--data", input_dir, "--feed", topic])

    capsys.readouterr()
    main(["peek", "--feed", topic])
    assert identity_of(parse_body(json.loads(capsys.readouterr().out)["body"]))
    main(
        [
            "relay",
            "--feed",
            topic,
            "--state",
            f"{tmp_path}/relay",
            "--to",
            f"{tmp_path}/out",
        ]
    )
    relayed = spark.read.parquet(f"{tmp_path}/out").dropDuplicates(["record_id"])
    assert_rows_equal(
        relayed.select("body"), FolderTopic("", topic).read(spark).select("body")
    )


def test_jsonl_events_are_relayed_once(spark, tmp_path):
    def make_event(table: str, text: str) -> str:
        return f'{{"source":{{"schema":"public","table":"{table}"}},"after":"{text}"}} '

    landing_dir = tmp_path / "landing"
    lines = [make_event("orders", "é"), make_event("orders", "é"), "{cut"]
    feed_args = ["--feed", f"lines:{landing_dir}"]
    relay_args = [
        "relay",
        *feed_args,
        "--state",
        f"{tmp_path}/state",
        "--to",
        f"{tmp_path}/out",
    ]
    landing_dir.mkdir()
    (landing_dir / "first.jsonl").write_bytes(
        "\n".join([*lines, make_event("notes", "")]).encode()
    )
    main(relay_args)
    (landing_dir / "second.jsonl.gz").write_bytes(
        gzip.compress(make_event("customers", "").encode())
    )
    main(relay_args)
    expected = [(line,) for line in [*lines[:2], make_event("customers", "")]]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out").select("body"), expected)

    main(["export", *feed_args, "--output", f"{tmp_path}/export"])
    assert spark.read.text(f"{tmp_path}/export").count() == 5


@pytest.mark.parametrize("count", [3, 1200])
def test_peek_prints_first_records_per_topic(spark, odd_dir, capsys, count):
    folder = odd_dir if count == 3 else data_dir("sf0.01")
    main(["peek", "--feed", f"{folder}/change_feed.parquet", "--count", str(count)])
    printed_ids = [
        json.loads(line)["record_id"] for line in capsys.readouterr().out.splitlines()
    ]
    expected_sql = f"""SELECT record_id FROM change_feed QUALIFY
        row_number() OVER (PARTITION BY topic ORDER BY shard, shard_offset, record_id)
        <= {count}"""
    assert_rows_equal(
        [(record_id,) for record_id in printed_ids], run_sql(expected_sql, folder)
    )


def test_export_uses_clock_ms_as_timestamp(spark, odd_dir, tmp_path):
    feed = f"{odd_dir}/change_feed.parquet"
    main(["export", "--feed", feed, "--output", f"{tmp_path}/out", "--clock-ms", "5"])
    timestamps = spark.read.text(f"{tmp_path}/out").select(
        json_tuple("value", "timestamp")
    )
    assert_rows_equal(timestamps.distinct(), [("5",), (None,)])


def test_estimates_date_range_counts_from_stored_sketches(spark, odd_dir, tmp_path):
    main(["sketch", "--data", odd_dir, "--output", f"{tmp_path}/days"])
    date_args = "--days 2025-03-03 2025-03-09"
    main(
        f"estimate --sketches {tmp_path}/days {date_args} --output {tmp_path}/out".split()
    )
    exact_counts_sql = """SELECT table_name, count(*), count(DISTINCT id) FROM all_logs
        WHERE epoch_ms(ts_ms)::DATE BETWEEN '2025-03-03' AND '2025-03-09' GROUP BY table_name"""
    estimates = spark.read.parquet(f"{tmp_path}/out")
    assert_rows_equal(
        estimates, run_sql(with_shared_relations(exact_counts_sql), odd_dir)
    )


def test_saved_model_scores_new_orders_once(spark, odd_dir, tmp_path):
    common_args = ["--data", odd_dir, "--model", f"{tmp_path}/model"]
    main(["train", *common_args, "--before", "2025-03-15"])
    for _ in range(2):
        main(["score", *common_args, "--output", f"{tmp_path}/out"])
    scored = (
        spark.read.parquet(f"{tmp_path}/out").where("risk BETWEEN 0 AND 1").drop("risk")
    )
    assert_rows_equal(
        scored, run_sql("SELECT lsn, id FROM order_log WHERE op = 'c'", odd_dir)
    )


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_all_queries().keys()


def test_sql_command_queries_registered_views(spark, odd_dir, capsys):
    main(["sql", "SELECT count(*) AS n FROM orders_changes", "--data", odd_dir])
    change_count = run_sql("SELECT DISTINCT * FROM order_log", odd_dir).num_rows
    assert f"|{change_count}|" in capsys.readouterr().out


def test_lake_compaction_time_travel_and_version_expiry(spark, tmp_path, capsys):
    lake_args = ["--lake", f"{tmp_path}/lake"]
    for _ in range(2):
        with Lake(spark, lake_args[1]).transaction() as tx:
            tx.append("orders", spark.range(3))
    main(["compact", *lake_args])
    main(["read", *lake_args, "--version", "0", "--output", f"{tmp_path}/first"])
    main(["expire", *lake_args, "--keep", "1"])
    assert spark.read.parquet(f"{tmp_path}/first").count() == 3
    assert len(capsys.readouterr().out.splitlines()) == 2
    main(["commits", *lake_args])
    assert json.loads(capsys.readouterr().out)["version"] == 2
