"""Apply customer requests and publish the resulting change events."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from rowtide.lake import Lake, Transaction
from rowtide.lake.mirror import merge_changes, seed_mirror
from rowtide.lake.outbox import Outbox
from rowtide.operators.envelope import encode_events
from rowtide.operators.loading import get_max_key
from rowtide.operators.pruning import prune_by_keys
from rowtide.operators.requests import REJECTED, outcomes_to_changes, run_requests
from rowtide.session import run_concurrently
from rowtide.shop import CUSTOMERS
from rowtide.sources.topics import Topic

logger = logging.getLogger(__name__)

OUTCOMES = "outcomes"
REJECTED_REQUESTS = "rejected_requests"
OVERTAKEN = "overtaken"
OVERTAKEN_REQUESTS = "overtaken_requests"


def apply_requests(
    customers: DataFrame, requests: DataFrame, lake: Lake, topic: Topic
) -> None:
    """Apply the requests after the last applied request ID, and publish one event per change.

    The first run creates the lake's ``customers`` table from ``customers``. That table, the
    ``outcomes`` and ``rejected_requests`` tables, the ID sequence and the outbox are committed
    atomically, so reruns are idempotent: nothing is applied or published twice.

    A request that arrives after later ones were applied can no longer run in order. It gets the
    outcome ``overtaken``, and is stored in ``overtaken_requests`` for resubmission.
    """
    outbox = Outbox(lake, topic, ["id", "lsn"], partial(encode_events, spec=CUSTOMERS))
    with lake.transaction() as tx:
        is_first_run = CUSTOMERS.name not in tx.tables
        last_applied_id = tx.notes.get("last_request")
        is_pending = (
            lit(True)
            if last_applied_id is None
            else col("request_id") > last_applied_id
        )
        conditions = is_pending, is_pending & (col("verb") == "insert"), ~is_pending
        (
            max_request_id,
            pending_count,
            insert_count,
            earlier_count,
        ), last_customer_id = run_concurrently(
            lake.spark,
            requests.agg(F.max("request_id"), *map(count_if, conditions)).first,
            lambda: (
                get_max_key(customers, "id") if is_first_run else tx.notes["last_id"]
            ),
        )

        def process_pending() -> DataFrame:
            pending = requests.where(is_pending)
            table = customers if is_first_run else tx.read(CUSTOMERS.name)
            pruned_customers = prune_by_keys(
                table, pending.select("email"), pending_count
            )
            return tx.append(
                OUTCOMES,
                run_requests(pruned_customers, pending, last_customer_id, insert_count),
            )

        if earlier_count:
            _record_superseded_requests(tx, requests.where(~is_pending))
        if pending_count or is_first_run:
            seed = partial(seed_mirror, tx, CUSTOMERS, customers)
            _apply_outcomes(
                tx, run_concurrently(lake.spark, process_pending, seed)[0], outbox
            )
            tx.notes.update(
                last_request=max_request_id, last_id=last_customer_id + insert_count
            )
    outbox.flush()


def _record_superseded_requests(tx: Transaction, earlier_requests: DataFrame) -> None:
    late_requests = tx.stage(
        earlier_requests.join(tx.read(OUTCOMES), "request_id", "left_anti")
    )
    if count := late_requests.count():
        tx.append(OVERTAKEN_REQUESTS, late_requests)
        outcomes = late_requests.withColumn("outcome", lit(OVERTAKEN))
        tx.append(
            OUTCOMES,
            tx.stored(OUTCOMES, []).unionByName(outcomes, allowMissingColumns=True),
        )
        logger.warning(
            "%d requests came too late to run, and are in %s", count, OVERTAKEN_REQUESTS
        )


def _apply_outcomes(tx: Transaction, outcomes: DataFrame, outbox: Outbox) -> None:
    """Use the stored outcomes to append rejections, merge changes and enqueue outbox events."""
    rejected = outcomes.where(col("outcome") == REJECTED).drop(
        "outcome", "before", "after"
    )
    changes = outcomes_to_changes(outcomes)
    run_concurrently(
        outcomes.sparkSession,
        partial(tx.append, REJECTED_REQUESTS, rejected),
        partial(merge_changes, tx, CUSTOMERS, changes),
        partial(outbox.accept, tx, changes),
    )
