"""Commands that write datasets and models derived from a table's snapshot and change log."""

from pyspark.sql.functions import col

from rowtide.analytics import cancellation, traffic
from rowtide.analytics.sales import build_order_documents
from rowtide.cli.options import (
    CONTINUOUS,
    DATA,
    DESCRIBE,
    OUTPUT,
    TABLE,
    CommandGroup,
    Invocation,
    Option,
    timestamp_option,
)
from rowtide.jobs.export import export_order_documents
from rowtide.model import CREATE
from rowtide.operators.history import build_scd_type2
from rowtide.operators.identity import redact_erased_pii
from rowtide.operators.state import compact_log, current_rows, rows_as_of
from rowtide.shop import ORDER_ITEMS, ORDERS
from rowtide.streaming.runner import append_to_folder

commands = CommandGroup()

_COLUMNS = Option("--columns", nargs="+", required=True, help="names of the columns")
_MODEL = Option("--model", required=True, help="folder of the model")


@commands.add(
    DATA, OUTPUT, TABLE, DESCRIBE, timestamp_option("at", "default: after all changes")
)
def state(run: Invocation) -> None:
    """Write a table's current state, or its state as of a source timestamp."""
    table = run.data.history(run.spec)
    at_ms = run.args.at_ms
    rows = current_rows(table) if at_ms is None else rows_as_of(table, at_ms)
    rows.write.parquet(run.args.output)


@commands.add(
    DATA,
    OUTPUT,
    TABLE,
    DESCRIBE,
    timestamp_option("horizon", "end of the past", required=True),
)
def compact_history(run: Invocation) -> None:
    """Write a compacted log: the latest change per key up to a horizon, plus all later changes."""
    compacted = compact_log(run.data.log(run.spec), run.spec, run.args.horizon_ms)
    compacted.write.parquet(run.args.output)


@commands.add(DATA, OUTPUT, TABLE, DESCRIBE, _COLUMNS)
def dimension(run: Invocation) -> None:
    """Write a type 2 slowly changing dimension that tracks the given columns."""
    versions = build_scd_type2(run.data.history(run.spec), run.args.columns)
    versions.write.parquet(run.args.output)


@commands.add(DATA, OUTPUT, TABLE, DESCRIBE, _COLUMNS)
def purge(run: Invocation) -> None:
    """Write a table's history with the given columns redacted for rows deleted at the source."""
    redact_erased_pii(run.data.history(run.spec), run.args.columns).write.parquet(
        run.args.output
    )


@commands.add(DATA, OUTPUT)
def documents(run: Invocation) -> None:
    """Export current orders with their nested items as JSON Lines."""
    order_documents = build_order_documents(
        run.data.history(ORDERS), run.data.history(ORDER_ITEMS)
    )
    export_order_documents(order_documents, run.args.output)


@commands.add(DATA, OUTPUT, DESCRIBE)
def sketch(run: Invocation) -> None:
    """Write a sketch of the changed keys per table and day, for use by `estimate`."""
    changes = traffic.union_change_logs(run.data.histories())
    traffic.daily_key_sketches(changes).write.parquet(run.args.output)


@commands.add(
    DATA, _MODEL, timestamp_option("before", "learn from earlier orders", required=True)
)
def train(run: Invocation) -> None:
    """Train and save the order cancellation model."""
    examples = cancellation.build_training_examples(run.data.log(ORDERS))
    cancellation.train(examples.where(col("ts_ms") < run.args.before_ms)).save(
        run.args.model
    )


@commands.add(DATA, _MODEL, OUTPUT, CONTINUOUS)
def score(run: Invocation) -> None:
    """Append the cancellation risk of every newly created order, using a saved model."""
    args = run.args
    new_orders = run.data.log_stream(ORDERS).where(col("op") == CREATE)
    scores = cancellation.score(new_orders, cancellation.load(args.model)).select(
        "lsn", "id", "risk"
    )
    append_to_folder(scores, args.output, args.continuous).awaitTermination()
