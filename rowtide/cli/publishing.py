"""Commands that publish to or consume from a topic."""

from dataclasses import replace

from rowtide.cli.options import (
    CONTINUOUS,
    DATA,
    DESCRIBE,
    FEED,
    LAKE,
    OUTPUT,
    SCHEMAS,
    STATE,
    TABLE_LIST,
    TO,
    TOPIC,
    CommandGroup,
    Invocation,
    Option,
    env_option,
    option_with_default,
)
from rowtide.functions.times import now_ms
from rowtide.jobs.backfill import consume_backlog, publish_snapshots
from rowtide.jobs.customer_requests import apply_requests
from rowtide.jobs.dead_letters import replay_dead_letters, split_dead_letters
from rowtide.jobs.export import export_simplified
from rowtide.jobs.live_snapshot import snapshot_and_hand_over
from rowtide.model import TableHistory, TableSpec
from rowtide.operators.events import get_latest_event_per_row
from rowtide.operators.offsets import get_first_records
from rowtide.shop import CUSTOMERS
from rowtide.sources.jdbc import Database
from rowtide.streaming import capture as capturing
from rowtide.streaming import progress
from rowtide.streaming import relay as relaying
from rowtide.streaming.runner import await_all

commands = CommandGroup()

_SNAPSHOT_MS = Option(
    "--snapshot-ms", type=int, help="when snapshots were taken (default: now)"
)
_PIECE_ROWS = Option(
    "--piece-rows", type=int, help="rows per piece (default: by cluster size)"
)


@commands.add(
    DATA,
    STATE,
    TO,
    TOPIC,
    SCHEMAS,
    TABLE_LIST,
    DESCRIBE,
    CONTINUOUS,
    _SNAPSHOT_MS,
    _PIECE_ROWS,
    Option(
        "--from-database",
        action="store_true",
        help="take the snapshots from $POSTGRES_HOST",
    ),
)
def capture(run: Invocation) -> None:
    """Snapshot tables, stream their change logs and publish every change once as JSON."""
    args = run.args
    data = replace(run.data, snapshot_ms=args.snapshot_ms or now_ms())

    def load_history(spec: TableSpec) -> TableHistory:
        if not args.from_database:
            return data.live_history(spec)
        database = Database.postgres(run.settings)
        folder = f"{args.state}/snapshots"
        return snapshot_and_hand_over(
            database, spec, data.log(spec), data.log_stream(spec), folder
        )

    specs = capturing.filter_allowed_tables(run.spark, run.specs, run.settings)
    tables = [load_history(spec) for spec in specs]
    batching_args = args.continuous, args.piece_rows
    queries = capturing.capture(
        tables, run.topic, args.state, run.settings, *batching_args
    )
    await_all(queries, stop_together=True)


@commands.add(
    DATA,
    STATE,
    LAKE,
    TO,
    TOPIC,
    SCHEMAS,
    TABLE_LIST,
    DESCRIBE,
    _SNAPSHOT_MS,
    _PIECE_ROWS,
    option_with_default("--batch-rows", 100_000_000, "most rows per consumed batch"),
    option_with_default("--run", 1, "number to stamp rows with"),
)
def backfill(run: Invocation) -> None:
    """Publish snapshots in resumable chunks, and ingest the topic's backlog in bounded batches."""
    args = run.args
    snapshot_ms = run.args.snapshot_ms or now_ms()
    specs = capturing.filter_allowed_tables(run.spark, run.specs, run.settings)
    tables = [
        TableHistory(spec, run.data.snapshot(spec), None, snapshot_ms) for spec in specs
    ]
    publish_snapshots(
        tables, run.topic, args.state, args.piece_rows, args.batch_rows, args.run
    )
    consume_backlog(run.topic, run.lake, args.batch_rows, args.run).awaitTermination()


@commands.add(
    FEED,
    STATE,
    TO,
    TOPIC,
    SCHEMAS,
    TABLE_LIST,
    CONTINUOUS,
    Option(
        "--monitor",
        dest="lake",
        help="lake in which to record the progress of every batch",
    ),
)
def relay(run: Invocation) -> None:
    """Forward raw events for the allowed tables to a single topic, unmodified."""
    args = run.args
    query = relaying.relay(
        run.feed_stream(), run.topic, args.state, run.settings, args.continuous
    )
    if args.lake:
        progress.monitor_query(query, run.lake)
    query.awaitTermination()


@commands.add(
    FEED, OUTPUT, TOPIC, env_option("group", "name of the consumer group"), CONTINUOUS
)
def replay(run: Invocation) -> None:
    """Replay a topic to a consumer group: in full on the first run, then incrementally."""
    args, records = run.args, run.feed_stream()
    relaying.replay_topic(
        records, args.output, run.settings, args.continuous
    ).awaitTermination()


@commands.add(FEED, option_with_default("--count", 1, "records per topic"))
def peek(run: Invocation) -> None:
    """Print the first records of every topic as JSON."""
    head_df = get_first_records(run.feed(), run.args.count).orderBy(
        "topic", "shard", "shard_offset"
    )
    for (line,) in head_df.selectExpr("to_json(struct(*))").toLocalIterator():
        print(line)


@commands.add(
    FEED,
    OUTPUT,
    DESCRIBE,
    CONTINUOUS,
    Option("--sinks", nargs="+", help="archive, deletes or table names (default: all)"),
)
def fan_out(run: Invocation) -> None:
    """Route events to independent sinks: an archive, one per table and one for deletes."""
    routes = relaying.routes(run.feed_stream(), run.specs)
    if not set(run.args.sinks or ()) <= set(routes):
        raise SystemExit(f"--sinks must be among {', '.join(routes)}")
    selected_routes = {sink: routes[sink] for sink in run.args.sinks or routes}
    await_all(relaying.fan_out(selected_routes, run.args.output, run.args.continuous))


@commands.add(FEED, TO, Option("--topic", required=True, help="name of the new topic"))
def compact_topic(run: Invocation) -> None:
    """Publish each row's latest event, keyed by row, to a new topic."""
    run.topic.publish_compacted(get_latest_event_per_row(run.feed()))


@commands.add(
    FEED, OUTPUT, Option("--clock-ms", type=int, help="time to stamp (default: now)")
)
def export(run: Invocation) -> None:
    """Write every event's operation, table and row images as JSON Lines."""
    export_simplified(run.feed(), run.args.output, run.args.clock_ms)


@commands.add(FEED, OUTPUT, DESCRIBE)
def dead_letters(run: Invocation) -> None:
    """Split a feed into valid records and dead letters that cannot be applied."""
    split_dead_letters(run.feed(), run.specs, run.args.output)


@commands.add(FEED, LAKE, TO, TOPIC)
def recover(run: Invocation) -> None:
    """Repair wrapped and double-encoded events, and publish those that are not duplicates."""
    replay_dead_letters(run.feed(), run.lake, run.topic)


@commands.add(DATA, LAKE, TO, TOPIC)
def requests(run: Invocation) -> None:
    """Apply new customer requests and publish the resulting change events."""
    apply_requests(
        run.data.snapshot(CUSTOMERS), run.data.requests(), run.lake, run.topic
    )
