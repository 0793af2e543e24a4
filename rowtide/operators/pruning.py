"""Prune a large table to the rows that a batch can affect."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, call_function, col, expr, lit, xxhash64
from pyspark.sql.types import IntegralType

from rowtide.operators.skew import is_broadcastable

MAX_KEY_RANGES = 256
# Maximum number of keys, or key buckets, used to build the ranges.
MAX_RANGE_BUCKETS = 4096

KeyRange = tuple[int, int]


def prune_by_key_ranges(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to a few ranges that cover every value in the single-column ``keys_df``.

    Unlike a join, this filter is pushed down to the scan, which skips row groups and pages outside
    the ranges. In files sorted by the column, a few scattered keys cost one page each. Rows with
    null keys are kept, and non-integer keys disable pruning.
    """
    (field,) = keys_df.schema
    if not isinstance(field.dataType, IntegralType):
        return df
    key = col(field.name)
    non_null_keys_df = keys_df.dropna()
    ranges = [
        (value, value) for (value,) in non_null_keys_df.take(MAX_RANGE_BUCKETS + 1)
    ]
    if len(ranges) > MAX_RANGE_BUCKETS:
        bucket = range_bucket(
            field.name, *non_null_keys_df.agg(F.min(key), F.max(key)).first()
        )
        bounds_df = non_null_keys_df.groupBy(bucket).agg(F.min(key), F.max(key))
        ranges = [row[1:] for row in bounds_df.collect()]
    return df.where(
        in_ranges(field.name, compute_covering_ranges(ranges)) | key.isNull()
    )


def range_bucket(column_name: str, low: int, high: int) -> Column:
    """Bucket a column by splitting ``[low, high]`` into at most ``MAX_RANGE_BUCKETS`` equal parts."""
    return call_function(
        "div", col(column_name), lit((high - low) // MAX_RANGE_BUCKETS + 1)
    )


def compute_covering_ranges(ranges: Iterable[KeyRange]) -> list[KeyRange]:
    """Merge disjoint ranges into at most ``MAX_KEY_RANGES`` ranges, excluding the widest gaps."""
    sorted_ranges = sorted(set(ranges))
    indices_by_gap = sorted(
        range(1, len(sorted_ranges)),
        key=lambda i: sorted_ranges[i - 1][1] - sorted_ranges[i][0],
    )
    split_indices = sorted(
        {0, *indices_by_gap[: MAX_KEY_RANGES - 1], len(sorted_ranges)}
    )
    return [
        (sorted_ranges[start][0], sorted_ranges[end - 1][1])
        for start, end in pairwise(split_indices)
    ]


def in_ranges(column_name: str, ranges: Sequence[KeyRange]) -> Column:
    # The SQL parser builds a balanced tree from a long OR chain; Column operators do not.
    predicates = (
        f"(`{column_name}` >= {low} AND `{column_name}` <= {high})"
        for low, high in ranges
    )
    return expr(" OR ".join(predicates) or "false")


def prune_by_keys(df: DataFrame, keys_df: DataFrame, max_key_count: int) -> DataFrame:
    """Semi-join ``df`` to the single-column ``keys_df`` if the keys are few enough to broadcast.

    Use this before a join or sort that would otherwise shuffle a whole table for a small batch.
    Only hashes are broadcast, so their size is known; a hash collision just keeps an extra row.
    """
    if not is_broadcastable(max_key_count):
        return df
    (key_name,) = keys_df.columns
    hashes_df = keys_df.select(
        xxhash64(keys_df[key_name].try_cast(df.schema[key_name].dataType)).alias(
            "_hash"
        )
    )
    return df.join(
        broadcast(hashes_df), xxhash64(key_name) == col("_hash"), "left_semi"
    )
