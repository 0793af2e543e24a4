"""Query and reporting commands."""

import json
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rowtide.analytics.quality import verify_feed
from rowtide.analytics.sales import status_report
from rowtide.analytics.traffic import estimate_changed_rows
from rowtide.analytics.views import register_views
from rowtide.cli.options import (
    DATA,
    DESCRIBE,
    FEED,
    LAKE,
    TABLE,
    CommandGroup,
    Invocation,
    Option,
    option_with_default,
)
from rowtide.plans.catalog import get_all_queries

commands = CommandGroup()

_RESULT_OPTIONS = (
    Option(
        "--output",
        help="new Parquet folder for the whole result (default: print a preview)",
    ),
    option_with_default("--rows", 20, "length of the preview"),
)
_NAME = Option(
    "name", choices=sorted(get_all_queries()), metavar="name", help="see `queries`"
)


@commands.add()
def queries(run: Invocation) -> None:
    """List the built-in queries."""
    summaries = {
        name: query_fn.__doc__.splitlines()[0]
        for name, query_fn in get_all_queries().items()
    }
    print("\n".join(f"{name:28}{summary}" for name, summary in summaries.items()))


@commands.add(_NAME, DATA, *_RESULT_OPTIONS)
def query(run: Invocation) -> None:
    """Run a built-in query over a data folder."""
    _write_or_show(get_all_queries()[run.args.name](run.spark, run.args.data), run)


@commands.add(
    Option("statement", help="a query in Spark SQL"), DATA, DESCRIBE, *_RESULT_OPTIONS
)
def sql(run: Invocation) -> None:
    """Run SQL over the views <table>_current and <table>_changes."""
    register_views(run.data.histories())
    _write_or_show(run.spark.sql(run.args.statement), run)


@commands.add(FEED, *_RESULT_OPTIONS)
def report(run: Invocation) -> None:
    """Report the current order count and revenue per status, directly from a raw feed."""
    _write_or_show(status_report(run.feed()), run)


@commands.add(
    Option("--sketches", required=True, help="folder that `sketch` wrote"),
    Option(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        required=True,
    ),
    *_RESULT_OPTIONS,
)
def estimate(run: Invocation) -> None:
    """Estimate how many distinct rows changed in a date range, without scanning the logs."""
    sketches = run.spark.read.parquet(run.args.sketches)
    start_date, end_date = (lit(day.isoformat()).cast("date") for day in run.args.days)
    sketches_in_range = sketches.where(col("change_day").between(start_date, end_date))
    _write_or_show(estimate_changed_rows(sketches_in_range, "table_name"), run)


@commands.add(
    LAKE,
    TABLE,
    Option("--version", type=int, help="default: the newest"),
    *_RESULT_OPTIONS,
)
def read(run: Invocation) -> None:
    """Read a lake table at its latest version, or time travel to an earlier one."""
    _write_or_show(run.lake.read(run.args.table, run.args.version), run)


@commands.add(DATA, FEED, DESCRIBE)
def verify(run: Invocation) -> None:
    """Check that replaying a topic reproduces the source tables; fail on any mismatch."""
    results = verify_feed(run.data.histories(), run.feed()).collect()
    print("\n".join(json.dumps(row.asDict()) for row in results))
    if any(row.different or row.missing or row.extra for row in results):
        raise SystemExit("the topic does not match its source")


def _write_or_show(df: DataFrame, run: Invocation) -> None:
    if run.args.output:
        df.write.parquet(run.args.output)
    else:
        df.show(run.args.rows, truncate=False)
