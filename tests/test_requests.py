"""Tests comparing customer request processing with a sequential reference implementation."""

import pytest
from pyspark.sql.functions import col

from rowtide.jobs.customer_requests import (
    OUTCOMES,
    OVERTAKEN_REQUESTS,
    REJECTED_REQUESTS,
    apply_requests,
)
from rowtide.lake import Lake
from rowtide.plans.data import ShopData
from rowtide.plans.loading.queries import apply_customer_requests
from rowtide.shop import CUSTOMERS
from rowtide.sources.topics import FolderTopic
from tests.support import (
    assert_rows_equal,
    data_dir,
    identity_of,
    parse_body,
    read_table_rows,
)


def apply_requests_sequentially(input_dir):
    """Apply requests in ID order; return each outcome with its affected row, and the final table."""
    by_email = {
        row["email"]: row for row in read_table_rows(input_dir, "shop_customers")
    }
    last_id = max(row["id"] for row in by_email.values())
    outcomes = []
    for request in sorted(
        read_table_rows(input_dir, "customer_requests"), key=lambda r: r["request_id"]
    ):
        request_id, requested_at, action, email, name = request.values()
        is_valid_name, is_valid_email = (
            text is not None and len(text) <= 100 for text in (name, email)
        )
        outcome, row = "rejected", dict.fromkeys(CUSTOMERS.names)
        last_id += action == "insert"
        if (
            action == "insert"
            and is_valid_name
            and is_valid_email
            and email not in by_email
        ):
            by_email[email] = dict(
                zip(CUSTOMERS.names, (last_id, name, email, requested_at, requested_at))
            )
            outcome, row = "c", by_email[email]
        elif action in ("update", "delete") and email not in by_email:
            outcome = "no_match"
        elif action == "update" and is_valid_name:
            by_email[email] = by_email[email] | {
                "name": name,
                "updated_at": requested_at,
            }
            outcome, row = "u", by_email[email]
        elif action == "delete":
            outcome, row = "d", by_email.pop(email)
        outcomes.append((request_id, outcome, *row.values()))
    return outcomes, list(by_email.values())


def test_outcomes_match_reference_on_sample_data(spark):
    sample_dir = data_dir("sf0.01")
    assert_rows_equal(
        apply_customer_requests(spark, sample_dir),
        apply_requests_sequentially(sample_dir)[0],
    )


def test_outcomes_match_reference_on_edge_cases_with_hot_key_splitting(
    spark, odd_dir, hot_splitting
):
    outcomes, _ = apply_requests_sequentially(odd_dir)
    assert {outcome for _, outcome, *_ in outcomes} == {
        "c",
        "u",
        "d",
        "no_match",
        "rejected",
    }
    assert_rows_equal(apply_customer_requests(spark, odd_dir), outcomes)


def test_reruns_resume_and_publish_exactly_once(spark, odd_dir, tmp_path, monkeypatch):
    shop = ShopData(spark, odd_dir)
    lake = Lake(spark, f"{tmp_path}/lake")
    customers_df = shop.snapshot(CUSTOMERS)
    topic = FolderTopic("changes", f"{tmp_path}/topic")

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(FolderTopic, "publish", raise_connection_error)
        apply_requests(
            customers_df, shop.requests().where(col("request_id") < 400), lake, topic
        )
    apply_requests(customers_df, shop.requests(), lake, topic)
    version_before_rerun = lake.newest()
    apply_requests(customers_df, shop.requests(), lake, topic)

    outcomes, expected_customers = apply_requests_sequentially(odd_dir)
    assert lake.newest() == version_before_rerun
    assert_rows_equal(lake.read(CUSTOMERS.name).drop("last_lsn"), expected_customers)
    rejected_ids = [
        (request_id,) for request_id, outcome, *_ in outcomes if outcome == "rejected"
    ]
    assert_rows_equal(lake.read(REJECTED_REQUESTS).select("request_id"), rejected_ids)
    assert_rows_equal(
        [
            identity_of(parse_body(record.body))
            for record in topic.read(spark).collect()
        ],
        [
            ("public", "customers", key, request_id, op)
            for request_id, op, key, *_ in outcomes
            if key is not None
        ],
    )


def test_late_arriving_requests_are_stored_and_logged(spark, odd_dir, tmp_path, caplog):
    shop = ShopData(spark, odd_dir)
    lake = Lake(spark, f"{tmp_path}/lake")
    topic = FolderTopic("changes", f"{tmp_path}/topic")
    is_late = col("request_id").between(50, 99)
    for requests_df in (
        shop.requests().where(~is_late),
        shop.requests(),
        shop.requests(),
    ):
        apply_requests(shop.snapshot(CUSTOMERS), requests_df, lake, topic)
    assert_rows_equal(
        lake.read(OUTCOMES).select("request_id"), shop.requests().select("request_id")
    )
    assert_rows_equal(lake.read(OVERTAKEN_REQUESTS), shop.requests().where(is_late))
    assert caplog.text.count("came too late") == 1
