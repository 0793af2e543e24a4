"""Market basket analysis: find products that are frequently ordered together."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, count, lit, try_divide

from rowtide.operators.frames import union_all
from rowtide.operators.skew import broadcast_if_small, salted_join
from rowtide.session import materialize

_PREFIX_JOIN_KEYS = ["order_id", "prefix"]


def frequent_product_sets(
    items: DataFrame, min_share: Fraction, min_baskets: int
) -> DataFrame:
    """Return all frequent itemsets of two or more products, with exact counts.

    An itemset must appear in at least ``min_baskets`` orders and ``min_share`` of all orders. As in
    Apriori, each iteration extends only the frequent itemsets by one product. Baskets are never
    collected into a single row, so there is no limit on basket or itemset size.
    """
    order_products = materialize(
        items.select("order_id", "product_name").dropna().distinct()
    )
    basket_sizes = order_products.groupBy("order_id").agg(count("*").alias("length"))
    size_histogram = dict(basket_sizes.groupBy("length").count().collect())
    total_orders = sum(size_histogram.values())
    min_count = max(min_baskets, math.ceil(min_share * total_orders), 1)
    cutoff, num_large = _get_basket_size_cutoff(size_histogram, min_count)
    large_orders = (
        broadcast_if_small(basket_sizes.where(col("length") > cutoff), num_large)
        if num_large
        else None
    )

    # Each row is an itemset in an order: ``prefix`` plus ``product``, which sorts after the prefix.
    empty_prefix = array().cast("array<string>").alias("prefix")
    candidates = order_products.select(
        "order_id", empty_prefix, col("product_name").alias("product")
    )
    levels = []
    while True:
        itemset_counts = candidates.groupBy("prefix", "product").agg(
            count("*").alias("basket_count")
        )
        levels.append(
            materialize(itemset_counts.where(col("basket_count") >= min_count))
        )
        if (num_itemsets := levels[-1].count()) < 2:
            break
        frequent = candidates.join(
            broadcast_if_small(levels[-1], num_itemsets),
            ["prefix", "product"],
            "left_semi",
        )
        candidates = _generate_candidates(materialize(frequent), large_orders)

    products = array_append("prefix", col("product"))
    return (
        union_all(levels)
        .where(F.size("prefix") > 0)
        .select(
            products.alias("products"),
            F.size(products).alias("set_size"),
            "basket_count",
            try_divide("basket_count", lit(total_orders)).alias("support"),
        )
    )


def _generate_candidates(
    itemsets: DataFrame, large_orders: DataFrame | None
) -> DataFrame:
    """Within each order, merge pairs of frequent itemsets that differ only in their last product.

    ``large_orders`` skip the self-join and are only checked against candidates from other orders.
    """

    def rename_to_next(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("product", "next")

    regular = (
        itemsets
        if large_orders is None
        else itemsets.join(large_orders, "order_id", "left_anti")
    )
    candidates = salted_join(
        regular, rename_to_next(regular), _PREFIX_JOIN_KEYS, ["product"]
    ).where("product < next")
    if large_orders is not None:
        large = itemsets.join(large_orders, "order_id", "left_semi")
        probes = large.join(
            candidates.drop("order_id").distinct(), ["prefix", "product"]
        )
        candidates = candidates.unionByName(
            probes.join(
                rename_to_next(large), [*_PREFIX_JOIN_KEYS, "next"], "left_semi"
            )
        )
    prefix = array_append("prefix", col("product")).alias("prefix")
    return candidates.select("order_id", prefix, col("next").alias("product"))


def _get_basket_size_cutoff(
    size_histogram: dict[int, int], min_count: int
) -> tuple[int, int]:
    """Return the basket size above which orders skip candidate generation, and how many do.

    Any ``min_count - 1`` orders can be skipped, since a frequent itemset must appear in at least
    one other. Skipping is worthwhile for orders with more pairs than all smaller orders combined.
    The cutoff affects only performance, not the result.
    """
    remaining_pairs = sum(
        size**2 * num_orders for size, num_orders in size_histogram.items()
    )
    result = (max(size_histogram, default=0), 0)
    num_large = 0
    for size, num_orders in sorted(size_histogram.items(), reverse=True):
        remaining_pairs = remaining_pairs - size**2 * num_orders
        num_large = num_large + num_orders
        if num_large < min_count and size**2 > remaining_pairs:
            result = size - 1, num_large
    return result
