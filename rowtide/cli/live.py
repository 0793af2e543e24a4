"""Commands that incrementally maintain derived tables."""

from rowtide.cli.options import (
    CONTINUOUS,
    DATA,
    DESCRIBE,
    FEED,
    LAKE,
    OUTPUT,
    TABLE,
    CommandGroup,
    Invocation,
    Option,
    duration_option,
    option_with_default,
)
from rowtide.operators.events import scan_headers
from rowtide.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, TABLES
from rowtide.streaming import orders, tables, windows
from rowtide.streaming.alerts import alert_on_stalled_orders
from rowtide.streaming.mart import maintain_order_mart
from rowtide.streaming.runner import append_to_folder

commands = CommandGroup()

_WIDTH = duration_option("width", 60, "length of a window")


@commands.add(DATA, LAKE, CONTINUOUS)
def mart(run: Invocation) -> None:
    """Maintain a denormalized orders table with customer details and item totals."""
    histories = map(run.data.live_history, TABLES)
    maintain_order_mart(*histories, run.lake, run.args.continuous).awaitTermination()


@commands.add(
    DATA,
    LAKE,
    TABLE,
    DESCRIBE,
    CONTINUOUS,
    option_with_default("--by", "status", "column to group by"),
    option_with_default("--amount", "total_amount", "column to sum"),
    Option("--top", type=int, help="also keep a list of this many leading groups"),
)
def totals(run: Invocation) -> None:
    """Maintain the count and sum of a table's current rows per group."""
    args = run.args
    inputs = run.data.live_history(run.spec), run.lake, args.by, args.amount
    if args.top:
        tables.maintain_top_groups(
            *inputs, args.top, args.continuous
        ).awaitTermination()
    else:
        tables.maintain_totals(*inputs, args.continuous).awaitTermination()


@commands.add(DATA, LAKE, CONTINUOUS)
def enrich(run: Invocation) -> None:
    """Append order changes enriched with the customer's name and email."""
    inputs = run.data.log_stream(ORDERS), run.data.snapshot(CUSTOMERS), run.lake
    orders.enrich_order_changes(*inputs, run.args.continuous).awaitTermination()


@commands.add(
    DATA, LAKE, CONTINUOUS, duration_option("within", 60, "greatest distance in time")
)
def match_items(run: Invocation) -> None:
    """Join new order items to new orders and append the matches."""
    inputs = run.data.log_stream(ORDERS), run.data.log_stream(ORDER_ITEMS), run.lake
    query = orders.match_items_to_orders(
        *inputs, run.args.within_ms, run.args.continuous
    )
    query.awaitTermination()


@commands.add(
    DATA,
    LAKE,
    CONTINUOUS,
    option_with_default("--status", "PENDING", "status that an order should leave"),
    duration_option("patience", 24 * 60, "how long it may keep that status"),
)
def alerts(run: Invocation) -> None:
    """Maintain a table of new orders that stayed in a status past the timeout."""
    args = run.args
    changes = run.data.log_stream(ORDERS)
    rule = args.status, args.patience_ms
    alert_on_stalled_orders(
        changes, run.lake, *rule, args.continuous
    ).awaitTermination()


@commands.add(
    DATA, LAKE, TABLE, DESCRIBE, CONTINUOUS, duration_option("gap", 30, "longest pause")
)
def sessions(run: Invocation) -> None:
    """Maintain session windows of changes per primary key."""
    args = run.args
    changes = run.data.log_stream(run.spec)
    key = run.spec.sole_key
    query = windows.maintain_sessions(
        changes, run.lake, args.gap_ms, key, args.continuous
    )
    query.awaitTermination()


@commands.add(
    DATA,
    LAKE,
    CONTINUOUS,
    _WIDTH,
    duration_option("slide", 15, "distance between windows"),
)
def revenue(run: Invocation) -> None:
    """Maintain the count and revenue of new orders in sliding windows."""
    args = run.args
    changes = run.data.log_stream(ORDERS)
    durations = args.width_ms, args.slide_ms
    windows.maintain_sliding_revenue(
        changes, run.lake, *durations, args.continuous
    ).awaitTermination()


@commands.add(
    DATA,
    OUTPUT,
    TABLE,
    DESCRIBE,
    CONTINUOUS,
    _WIDTH,
    duration_option("lateness", 10, "how long to wait"),
)
def window_counts(run: Invocation) -> None:
    """Append each window's change count once, after the allowed lateness has passed."""
    args = run.args
    changes = run.data.log_stream(run.spec)
    durations = (args.width_ms, args.lateness_ms)
    log_df = run.data.log(run.spec)
    windows.count_closed_windows(
        changes, args.output, *durations, args.continuous
    ).awaitTermination()
    windows.report_late_rows(log_df, args.output, *durations)


@commands.add(FEED, LAKE, CONTINUOUS, _WIDTH)
def metrics(run: Invocation) -> None:
    """Maintain event counts and capture lag per window, table and operation."""
    args, records = run.args, run.feed_stream()
    query = windows.maintain_change_metrics(
        records, run.lake, args.width_ms, args.continuous
    )
    query.awaitTermination()


@commands.add(FEED, OUTPUT, CONTINUOUS)
def headers(run: Invocation) -> None:
    """Append each raw record's source, operation, position and timestamps as typed columns."""
    headers_df = scan_headers(run.feed_stream())
    append_to_folder(
        headers_df, run.args.output, run.args.continuous
    ).awaitTermination()
