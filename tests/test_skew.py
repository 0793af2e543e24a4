"""Tests that hot keys are detected and split without changing results."""

from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rowtide.analytics.baskets import frequent_product_sets
from rowtide.operators import ordered
from rowtide.operators.ordered import SEGMENT_COLUMN, KeyOrder, number_rows
from rowtide.operators.skew import (
    find_hot_keys,
    lookup_join,
    target_split_count,
    salted_join,
)
from tests.support import assert_rows_equal, create_df

ROW_COUNT = 300_000


@pytest.fixture
def lopsided(spark):
    """Return skewed rows: a third have key 1, about a tenth a null key, and the rest unique keys."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 1).when(row_id % 7 != 0, row_id + 2)
    return spark.range(ROW_COUNT).select(
        key.alias("key"), (row_id * row_id).alias("place")
    )


def generate_random_rows(count):
    rng = Random(count)
    keys = [1] * 20 + list(range(30))
    values = [None, None, None, -4, 0, 9]
    positions = rng.sample(range(-(2**40), 2**40), count)
    return [(rng.choice(keys), position, rng.choice(values)) for position in positions]


def test_detects_only_skewed_keys_as_hot(lopsided):
    hot_keys = find_hot_keys(lopsided, "key")
    assert_rows_equal(
        lopsided.where(hot_keys.contains("key")).select("key").distinct(),
        [(1,), (None,)],
    )
    assert not find_hot_keys(lopsided, "place")


def test_hot_key_is_scanned_in_small_segments(spark, lopsided):
    df = lopsided.dropna()
    scanned_df = KeyOrder.measure(df, ["key"], ["place"]).scan(
        df, n=ordered.sum_before(lit(1))
    )
    segments_df = scanned_df.groupBy("key", SEGMENT_COLUMN).agg(
        F.count("*").alias("rows"), F.max("n").alias("n")
    )
    max_segment_size, max_running_count = segments_df.agg(
        F.max("rows"), F.max("n")
    ).first()
    assert max_segment_size < ROW_COUNT / target_split_count(spark)
    assert max_running_count == ROW_COUNT // 3 - 1


@pytest.mark.parametrize("split", [False, True])
def test_window_values_match_per_key_reference(spark, hot_splitting, split):
    rows = generate_random_rows(300)
    df = create_df(spark, rows, "key int, place bigint, value int")
    value_col = col("value")
    key_order = (
        KeyOrder.measure(df, ["key"], ["place"])
        if split
        else KeyOrder(["key"], ["place"])
    )
    assert bool(key_order.cuts) == split
    scanned_df = key_order.scan(
        key_order.distinct(df.union(df)),
        previous=ordered.previous("value"),
        following=ordered.following("value"),
        last=ordered.last_before(value_col),
        total=ordered.sum_before(value_col),
        greatest=ordered.max_before(value_col),
        least=ordered.min_after(value_col),
    )

    def compute_expected_row(key, position, _):
        before = [(v,) for k, p, v in sorted(rows) if k == key and p < position]
        after = [(v,) for k, p, v in sorted(rows) if k == key and p > position]
        values_before, values_after = (
            [v for (v,) in frame if v is not None] for frame in (before, after)
        )
        neighbours = before[-1] if before else None, after[0] if after else None
        extremes = max(values_before, default=None), min(values_after, default=None)
        return (
            position,
            *neighbours,
            values_before[-1] if values_before else None,
            sum(values_before),
            *extremes,
        )

    actual_df = scanned_df.select(
        "place", "previous", "following", "last", "total", "greatest", "least"
    )
    assert_rows_equal(actual_df, [compute_expected_row(*row) for row in rows])


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_rows_are_numbered_without_gaps(spark, count):
    rows = generate_random_rows(count)
    df = create_df(spark, rows, "key int, place bigint, value int")
    numbered_df = number_rows(df, "place", "number", after=2**40).select(
        "number", "place"
    )
    assert_rows_equal(
        numbered_df,
        enumerate(sorted(position for _, position, _ in rows), start=2**40 + 1),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, hot_splitting, how):
    keys = [1] * 30 + [2] * 30 + [None] * 30 + list(range(3, 20))
    fact_df = create_df(spark, list(enumerate(keys)), "line int, key int")
    dim_df = create_df(
        spark, [(k, f"{k}") for k in (None, 1, 5, 99)], "key bigint, label string"
    )
    assert find_hot_keys(fact_df, "key")
    assert_rows_equal(
        lookup_join(fact_df, dim_df, "key", how), fact_df.join(dim_df, "key", how)
    )


def test_oversized_orders_count_toward_support_without_being_mined(spark):
    """Order 0 contains thousands of frequent products; order -1 contains the even-numbered ones."""
    pairs = [(str(2 * n), str(2 * n + 2)) for n in range(0, 1500, 2)]
    pairs += [(str(2 * n + 1), str(2 * n + 3)) for n in range(0, 1500, 2)]
    baskets = [pair for index, pair in enumerate(pairs) for _ in range(3 + index % 2)]
    order_lines = [
        (order_id, product)
        for order_id, pair in enumerate(baskets, start=1)
        for product in pair
    ]
    order_lines += [(0, str(n)) for n in range(3000)] + [
        (-1, str(n)) for n in range(0, 3000, 2)
    ]
    items_df = create_df(spark, order_lines, "order_id bigint, product_name string")

    support_counts = {
        pair: n + 2 - int(pair[0]) % 2 for pair, n in Counter(baskets).items()
    }
    actual_df = frequent_product_sets(items_df, Fraction(0), 5).select(
        "products", "basket_count"
    )
    assert_rows_equal(
        actual_df,
        [(sorted(pair), count) for pair, count in support_counts.items() if count >= 5],
    )


def test_finds_itemsets_supported_mostly_by_oversized_orders(spark):
    order_lines = [
        (2 * (n // 2) + offset, f"{n:04d}") for n in range(3000) for offset in (0, 1)
    ]
    order_lines += [
        (oversized_id, f"{n:04d}") for oversized_id in (-1, -2, -3) for n in range(3000)
    ]
    items_df = create_df(spark, order_lines, "order_id bigint, product_name string")
    actual_df = frequent_product_sets(items_df, Fraction(1, 1000), 5).select(
        "products", "basket_count"
    )
    assert_rows_equal(
        actual_df, [([f"{n:04d}", f"{n + 1:04d}"], 5) for n in range(0, 3000, 2)]
    )


def test_salted_join_matches_plain_join(spark, hot_splitting):
    skewed_df = create_df(
        spark, generate_random_rows(200), "key int, place bigint, value int"
    )
    small_df = create_df(
        spark, [(1, "a"), (1, "b"), (5, "c"), (None, "d")], "key bigint, label string"
    )
    assert_rows_equal(
        salted_join(skewed_df, small_df, ["key"], ["place"]),
        skewed_df.join(small_df, "key"),
    )
