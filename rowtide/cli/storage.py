"""Commands for table ingestion, replication and maintenance."""

import json
from datetime import datetime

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
    timestamp_option,
    option_with_default,
)
from rowtide.jobs.daily_versions import commit_daily_versions
from rowtide.jobs.initial_load import load_tables
from rowtide.jobs.replica_repair import repair_replica
from rowtide.lake.upkeep import TARGET_FILE_BYTES, compact_files
from rowtide.model import TableHistory
from rowtide.sources.tables import read_table, stream_table
from rowtide.streaming.delivery import deliver_exactly_once, write_change_tables
from rowtide.streaming.evolving import sync_tables
from rowtide.streaming.relay import load_new_files
from rowtide.streaming.replicas import maintain_replicas
from rowtide.streaming.tables import maintain_catalog_mirror, maintain_mirror

commands = CommandGroup()

_MEGABYTE = 2**20
_LOG = Option("--log", required=True, help="path at which the table's change log lands")
_KEEP = option_with_default("--keep", 7, "how many versions stay readable")


@commands.add(
    DATA,
    OUTPUT,
    DESCRIBE,
    Option(
        "--clock",
        type=datetime.fromisoformat,
        help="for omitted timestamps (default: now)",
    ),
)
def load(run: Invocation) -> None:
    """Load raw dumps into typed tables, enforcing all constraints."""
    load_tables(list(run.data.dumps().values()), run.args.output, run.args.clock)


@commands.add(
    _LOG,
    OUTPUT,
    TABLE,
    DESCRIBE,
    option_with_default("--run", 1, "number to stamp rows with"),
)
def load_changes(run: Invocation) -> None:
    """Incrementally append change files that have not been loaded yet."""
    changes = stream_table(run.spark, run.args.log, run.spec.log_schema, nested=True)
    load_new_files(changes, run.args.output, run.args.run).awaitTermination()


@commands.add(FEED, LAKE, DESCRIBE, CONTINUOUS)
def deliver(run: Invocation) -> None:
    """Store every change from an at-least-once feed exactly once."""
    deliver_exactly_once(
        run.feed_stream(), run.lake, run.args.continuous, run.specs
    ).awaitTermination()


@commands.add(FEED, LAKE, DESCRIBE, CONTINUOUS)
def replicate(run: Invocation) -> None:
    """Replicate the configured tables from their change events, supporting any primary key."""
    records = run.feed_stream()
    maintain_replicas(
        records, run.specs, run.lake, run.args.continuous
    ).awaitTermination()


@commands.add(FEED, LAKE, DESCRIBE, CONTINUOUS)
def sync(run: Invocation) -> None:
    """Sync every table in a feed to the lake, with table discovery and schema evolution."""
    sync_tables(
        run.feed_stream(), run.specs, run.lake, run.args.continuous
    ).awaitTermination()


@commands.add(FEED, LAKE, DESCRIBE, CONTINUOUS)
def lake_write(run: Invocation) -> None:
    """Stream raw events into one typed change table per source table, quarantining bad records."""
    records = run.feed_stream()
    write_change_tables(
        records, run.specs, run.lake, run.args.continuous
    ).awaitTermination()


@commands.add(
    Option("--snapshot", required=True, help="path of the table's snapshot"),
    _LOG,
    LAKE,
    TABLE,
    DESCRIBE,
    CONTINUOUS,
    Option(
        "--into",
        help="catalog table to merge into; the lake then holds only the progress",
    ),
)
def lake_merge(run: Invocation) -> None:
    """Keep a target table in sync with its source by merging the change log into it."""
    args, spec = run.args, run.spec
    table = TableHistory(
        spec,
        read_table(run.spark, args.snapshot, spec.row_schema),
        stream_table(run.spark, args.log, spec.log_schema, nested=True),
    )
    if args.into:
        checkpoint = f"{args.lake}/_checkpoint_of_{args.into}"
        maintain_catalog_mirror(
            table, args.into, checkpoint, args.continuous
        ).awaitTermination()
    else:
        maintain_mirror(table, run.lake, args.continuous).awaitTermination()


@commands.add(
    DATA, LAKE, TABLE, DESCRIBE, Option("--output", help="new folder for the repairs")
)
def repair(run: Invocation) -> None:
    """Reconcile the lake's copy of a replica with the source's current rows."""
    data, spec = run.data, run.spec
    repairs = repair_replica(data.current(spec), data.replica(spec), spec, run.lake)
    if run.args.output:
        repairs.write.parquet(run.args.output)


@commands.add(
    DATA,
    LAKE,
    TABLE,
    DESCRIBE,
    _KEEP,
    timestamp_option("closed", "time up to which the log is complete (default: now)"),
    Option(
        "--merge-late",
        action="store_true",
        help="accept changes of days already committed",
    ),
)
def versions(run: Invocation) -> None:
    """Commit one queryable table version for each new day of captured changes."""
    args, table = run.args, run.data.history(run.spec)
    commit_daily_versions(table, run.lake, args.keep, args.closed_ms, args.merge_late)


@commands.add(
    LAKE,
    TABLE,
    option_with_default("--file-mb", TARGET_FILE_BYTES // _MEGABYTE, "file size"),
)
def compact(run: Invocation) -> None:
    """Compact a lake table's small files into fewer, larger ones."""
    compact_files(run.lake, run.args.table, run.args.file_mb * _MEGABYTE)


@commands.add(LAKE)
def commits(run: Invocation) -> None:
    """Print a lake's retained versions as JSON, with each table's size in bytes."""
    for version in run.lake.versions():
        sizes = {name: table.size for name, table in version.tables.items()}
        entry = {
            "version": version.number,
            "committed_ms": version.committed_ms,
            "bytes": sizes,
        }
        print(json.dumps(entry))


@commands.add(LAKE, _KEEP)
def expire(run: Invocation) -> None:
    """Expire old lake versions, and print the unreferenced folders that can be deleted."""
    run.lake.expire(run.args.keep)
    for folder in run.lake.unused_folders():
        print(folder)
