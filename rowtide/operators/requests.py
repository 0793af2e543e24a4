"""Execute single-row statements against the customers table with serial semantics.

Statements identify a customer by email, so only statements on the same email interact. The state
a statement sees is determined by the last preceding statement that took effect. This turns the
sequential replay into two ordered scans that parallelize even within a single hot email address.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    char_length,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rowtide.functions.logic import first_match
from rowtide.functions.times import floor_div, to_micros
from rowtide.model import CREATE, DELETE, SNAPSHOT_POSITION, UPDATE, old
from rowtide.operators.frames import union_all
from rowtide.operators.ordered import KeyOrder, last_before, number_rows
from rowtide.operators.state import get_latest_per_key
from rowtide.shop import CUSTOMERS

REJECTED, NO_MATCH = "rejected", "no_match"


def run_requests(
    customers_df: DataFrame,
    requests_df: DataFrame,
    last_id: int,
    insert_count: int | None = None,
) -> DataFrame:
    """Return each request's ``outcome`` with the customer's ``before`` and ``after`` images.

    The outcome is ``c``, ``u``, ``d``, ``no_match`` or ``rejected``. New ids follow ``last_id``,
    and, as with a database sequence, an insert consumes one even if it is rejected. If the table
    already contains a duplicate email, requests target the customer with the lowest id.
    """
    verb = col("verb")
    is_insert = verb == "insert"
    is_update = verb == "update"
    is_delete = verb == "delete"
    inserts_df = number_rows(
        requests_df.where(is_insert), "request_id", "id", last_id, insert_count
    )
    numbered_df = union_all([inserts_df, requests_df.where(~is_insert)])

    # Exclude requests from the scans if their outcome does not depend on the table state.
    static_outcome = first_match(
        [
            (is_insert & ~(_is_valid("name") & _is_valid("email")), REJECTED),
            (~(is_insert | is_update | is_delete), REJECTED),
            (isnull("email"), NO_MATCH),
        ]
    )
    timestamp_columns = {
        "created_at": col("requested_at"),
        "updated_at": col("requested_at"),
    }
    statements_df = numbered_df.where(static_outcome.isNull()).withColumns(
        timestamp_columns
    )

    # Model existing customers as inserts that precede every request.
    existing_df = get_latest_per_key(
        customers_df.select(CUSTOMERS.names), ["email"], bitwise_not("id")
    )
    initial_inserts_df = existing_df.withColumns(
        {"request_id": lit(SNAPSHOT_POSITION), "verb": lit("insert")}
    )
    key_order = KeyOrder.measure(
        requests_df.where(static_outcome.isNull()), ["email"], ["request_id"]
    )

    # An email is in use after a valid insert, accepted or not, and available after a delete.
    in_use = last_before(when(~is_update, is_insert))
    email_exists = coalesce("in_use", lit(False))
    outcomes_df = key_order.scan(
        union_all([statements_df, initial_inserts_df]), in_use=in_use
    ).withColumn(
        "outcome",
        when(is_insert, when(email_exists, REJECTED).otherwise(CREATE))
        .when(~email_exists, NO_MATCH)
        .when(is_delete, DELETE)
        .when(_is_valid("name"), UPDATE)
        .otherwise(REJECTED),
    )

    outcome = col("outcome")
    with_prior_state_df = key_order.scan(
        outcomes_df,
        created=last_before(when(outcome == CREATE, struct("id", "created_at"))),
        written=last_before(
            when(outcome.isin(CREATE, UPDATE), struct("name", "updated_at"))
        ),
    )
    before_image = struct(
        "created.id",
        "written.name",
        "email",
        "created.created_at",
        "written.updated_at",
    )
    updated_image = struct(
        "created.id", "name", "email", "created.created_at", "updated_at"
    )
    after_image = when(outcome == CREATE, struct(CUSTOMERS.names)).when(
        outcome == UPDATE, updated_image
    )
    executed_df = with_prior_state_df.where(
        col("request_id") != SNAPSHOT_POSITION
    ).select(
        *requests_df.columns,
        "outcome",
        when(outcome.isin(UPDATE, DELETE), before_image).alias("before"),
        after_image.alias("after"),
    )
    skipped_df = requests_df.withColumn("outcome", static_outcome).where(
        isnotnull("outcome")
    )
    return union_all([executed_df, skipped_df])


def outcomes_to_changes(outcomes_df: DataFrame) -> DataFrame:
    """Convert accepted requests to a customer change log, with one transaction per request."""
    requested_ms = floor_div(to_micros(col("requested_at")), 1000)
    return CUSTOMERS.as_log(
        outcomes_df.where(col("outcome").isin(CREATE, UPDATE, DELETE)),
        lsn=col("request_id"),
        id=coalesce("after.id", "before.id"),
        op=col("outcome"),
        tx_id=col("request_id"),
        ts_ms=requested_ms,
        capture_ms=requested_ms,
        has_old=isnotnull("before"),
        **{name: col("after")[name] for name in CUSTOMERS.value_names},
        **{old(name): col("before")[name] for name in CUSTOMERS.value_names},
    )


def _is_valid(column_name: str) -> Column:
    return isnotnull(column_name) & (
        char_length(column_name) <= CUSTOMERS.column(column_name).max_length
    )
