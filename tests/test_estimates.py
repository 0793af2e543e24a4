"""Accuracy tests for sketches, samples and models, using exact results and held-out data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, nullif, when

from rowtide.analytics import cancellation, traffic
from rowtide.analytics.forecast import forecast_volume
from rowtide.analytics.segments import segment_customers
from rowtide.functions.times import DAY_MS, HOUR_MS, WEEK_MS
from rowtide.operators.history import sample_histories
from rowtide.plans.data import MID_MONTH_MS, ShopData
from rowtide.plans.history.queries import audit_sample
from rowtide.plans.monitoring import queries as monitoring
from rowtide.plans.sales import queries as sales
from rowtide.shop import ORDERS
from tests.odd_shop import LOGS
from tests.support import (
    assert_rows_equal,
    data_dir,
    create_df,
    identity_of,
    parse_body,
    collect_rows,
    read_table_rows,
)


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir("sf0.1")


def log_rows(folder):
    return [
        (spec.name, row)
        for log, spec in LOGS.items()
        for row in read_table_rows(folder, log)
    ]


def get_event_date(row):
    return date(1970, 1, 1) + timedelta(days=row["ts_ms"] // DAY_MS)


def area_under_curve(scores, labels):
    """Return the ROC AUC: the probability that a positive outscores a negative (ties count half)."""
    scores, labels = np.array(scores), np.array(labels)
    negative_scores = np.sort(scores[~labels])
    ranks = [
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    ]
    return np.mean(ranks) / len(negative_scores)


def test_approx_changed_rows_is_within_five_percent(spark, folder):
    ids_by_group = defaultdict(list)
    for table, row in log_rows(folder):
        for period in (str(get_event_date(row)), "all"):
            ids_by_group[table, period].append(row["id"])
    estimates = monitoring.approx_changed_rows(spark, folder).collect()
    assert_rows_equal(
        [row[:3] for row in estimates],
        [(*key, len(ids)) for key, ids in ids_by_group.items()],
    )
    for table, period, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(ids_by_group[table, period])), rel=0.05
        )


def test_duplicates_do_not_affect_distinct_estimate(spark):
    def estimate_distinct_ids(changes):
        estimates_df = traffic.estimate_changed_rows(
            traffic.daily_key_sketches(changes), "table_name"
        )
        return estimates_df.first().changed_ids

    columns = {"table_name": lit("t"), "ts_ms": col("id") * 1000}
    changes = spark.range(200_000, numPartitions=3).withColumns(columns)
    assert estimate_distinct_ids(changes) == pytest.approx(200_000, rel=0.05)
    assert estimate_distinct_ids(
        changes.union(changes).repartition(5)
    ) == estimate_distinct_ids(changes)


def test_lag_quantiles_are_within_rank_error(spark, folder):
    lags = defaultdict(list)
    for table, row in log_rows(folder):
        lags[table, get_event_date(row)].append(row["capture_ms"] - row["ts_ms"])
    results = monitoring.approx_lag_quantiles(spark, folder).collect()
    assert_rows_equal([row[:2] for row in results], lags)
    for table, day, count, *estimates, max_lag in results:
        sorted_lags = sorted(lags[table, day])
        assert (count, max_lag) == (
            len(sorted_lags),
            sorted_lags[-1],
        ) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = [
                rank for rank, lag in enumerate(sorted_lags, start=1) if lag == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 1 + count / 1000
            )


def test_approx_hot_rows_finds_all_hot_keys(spark, folder):
    event_keys = (
        identity_of(parse_body(row["body"]))
        for row in read_table_rows(folder, "change_feed")
    )
    counts = Counter(event_key[:3] for event_key in event_keys if event_key)
    total = counts.total()
    results = monitoring.approx_hot_rows(spark, folder).collect()
    hot_keys = {key for key, count in counts.items() if count >= 0.01 * total}
    assert hot_keys and hot_keys <= {row[:3] for row in results}
    for *key, estimate, reported_total in results:
        assert counts[tuple(key)] >= 0.005 * total and reported_total == total
        assert estimate == pytest.approx(counts[tuple(key)], abs=0.005 * total)


def test_audit_sample_is_stable_and_has_complete_histories(spark):
    folder = data_dir("sf0.1")
    sample = audit_sample(spark, folder)
    log = ShopData(spark, folder).log(ORDERS)
    sampled_ids = sample.select("id").distinct()
    order_count = log.select("id").distinct().count()
    assert abs(sampled_ids.count() - 0.05 * order_count) <= order_count**0.5 + 1
    assert_rows_equal(
        sample, log.join(sampled_ids, "id").select(sample.columns).distinct()
    )

    is_before_cutoff = col("ts_ms") < MID_MONTH_MS
    earlier_sample = sample_histories(
        log.where(is_before_cutoff).repartition(3), ORDERS, 0.05
    )
    assert_rows_equal(
        earlier_sample.select(sample.columns), sample.where(is_before_cutoff)
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_error_is_comparable_to_naive_baselines(spark, scale):
    start_ms = MID_MONTH_MS + WEEK_MS
    changes = {(t, r["id"], r["lsn"], r["ts_ms"]) for t, r in log_rows(data_dir(scale))}
    volume = Counter(
        (table, ts_ms // HOUR_MS * HOUR_MS) for table, _, _, ts_ms in changes
    )
    forecasts = monitoring.forecast_change_volume(spark, data_dir(scale)).collect()
    errors = []
    assert len({row[:2] for row in forecasts}) == len(forecasts) == 3 * 168
    for table, hour, forecast, actual in forecasts:
        assert actual == volume[table, hour] and forecast >= 0
        same_hour_counts = [
            volume[table, start_ms + hour % DAY_MS - n * DAY_MS] for n in range(1, 22)
        ]
        predictions = np.array(
            [forecast, volume[table, hour - WEEK_MS], np.mean(same_hour_counts)]
        )
        errors.append(abs(predictions - actual))
    model_error, *baseline_errors = np.sum(errors, axis=0)
    assert model_error <= 1.05 * max(baseline_errors)


def test_forecast_does_not_leak_future_data(spark):
    changes = traffic.union_change_logs(ShopData(spark, data_dir("sf0.01")).histories())

    def run_forecast(input_df):
        volume = traffic.hourly_volume(input_df)
        return forecast_volume(volume, ["orders", "silent"], MID_MONTH_MS, 48).drop(
            "actual"
        )

    assert_rows_equal(
        run_forecast(changes), run_forecast(changes.where(col("ts_ms") < MID_MONTH_MS))
    )


def test_cancellation_risk_ranks_held_out_orders(spark):
    folder = data_dir("sf0.1")
    log = sorted(read_table_rows(folder, "order_log"), key=lambda row: -row["lsn"])
    inserts_by_id = {row["id"]: row for row in log if row["op"] == "c"}
    cancelled_ids = {row["id"] for row in log if row["status"] == "CANCELLED"}
    scored = sales.predict_order_cancellation(spark, folder).collect()
    holdout_ids = [
        key for key, row in inserts_by_id.items() if row["ts_ms"] >= MID_MONTH_MS
    ]
    assert_rows_equal(
        [(row.id, row.cancelled) for row in scored],
        [(k, k in cancelled_ids) for k in holdout_ids],
    )

    ids, risks, labels = zip(*scored)
    amounts = [inserts_by_id[key]["total_amount"] for key in ids]
    baseline_scores = [
        -np.inf if amount is None else float(amount) for amount in amounts
    ]
    assert 0 <= min(risks) and max(risks) <= 1
    assert (
        area_under_curve(risks, labels)
        >= area_under_curve(baseline_scores, labels) - 0.03
        > 0.5
    )


def test_saved_model_scores_match_retrained_model(spark, odd_dir, tmp_path):
    examples = cancellation.build_training_examples(
        ShopData(spark, odd_dir).log(ORDERS)
    )
    cancellation.train(examples).save(f"{tmp_path}/model")
    saved = cancellation.load(f"{tmp_path}/model")
    retrained = cancellation.train(examples.repartition(5))
    assert_rows_equal(
        cancellation.score(examples, saved), cancellation.score(examples, retrained)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_clusters(spark, scale):
    customers = collect_rows(sales.customer_segments(spark, data_dir(scale)))
    points = np.log1p(
        [[row["order_count"], max(float(row["revenue"]), 0)] for row in customers]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row["segment"] for row in customers])
    assert set(segments) == set(range(5))

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize(
    "amounts", [[None, None, None], [None, Decimal(-5), Decimal(9)]]
)
def test_customers_with_equal_features_share_a_segment(spark, amounts):
    rows = [
        {"customer_id": key, "total_amount": amount}
        for key, amount in enumerate(amounts)
    ]
    orders = create_df(spark, [*rows, {"total_amount": Decimal(1)}], ORDERS.row_schema)
    first, second, third = segment_customers(orders, 5).orderBy("customer_id").collect()
    assert (first.order_count, first.revenue, first.segment) == (1, 0, second.segment)
    assert (third.segment == first.segment) == (amounts[2] is None)


def test_outlier_does_not_collapse_other_segments(spark):
    amounts = [Decimal(10_000 + n) / 10 for n in range(150)] + [Decimal(99_999_999)]
    rows = [
        {"customer_id": key, "total_amount": amount}
        for key, amount in enumerate(amounts)
    ]
    results = segment_customers(create_df(spark, rows, ORDERS.row_schema), 5).collect()
    points, segments = np.array(
        [(np.log1p(float(row.revenue)), row.segment) for row in results]
    ).T
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == segment].mean() for segment in range(5)])
    assert np.mean(abs(points[:, None] - centroids).argmin(axis=1) == segments) >= 0.95


def test_risk_model_separates_amounts_that_differ_by_cents(spark):
    cents = col("id") * 13 % 700
    examples = spark.range(1400).withColumns(
        {
            "ts_ms": col("id") * HOUR_MS,
            "customer_id": nullif(col("id") % 11, lit(0)),
            "total_amount": (95 + cents / 100).cast("decimal(10,2)"),
            "cancelled": cents >= 350,
        }
    )
    model = cancellation.train(examples.where("id < 800"))
    scored = cancellation.score(examples.where("id >= 800"), model)
    assert area_under_curve(*zip(*scored.select("risk", "cancelled").collect())) >= 0.99


def test_forecast_uses_full_history(spark):
    def run_forecast(weeks: int) -> float:
        hours = spark.range(-weeks * WEEK_MS, 0, HOUR_MS).toDF("hour_start_ms")
        count = (
            when(hours.hour_start_ms < -8 * WEEK_MS, 19).otherwise(10).cast("bigint")
        )
        volume = hours.withColumns({"table_name": lit("t"), "change_count": count})
        return forecast_volume(volume, ["t"], 0, 1).first().forecast

    assert (run_forecast(8), run_forecast(9)) == (10, 11)
