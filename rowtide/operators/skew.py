"""Hot key detection and skew-aware joins.

Sampling only determines how work is partitioned. Every row is still processed, so a poor estimate
can hurt performance but never changes a result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rowtide.session import parallelism

SAMPLE_RATE = 0.001
# A key with fewer rows than this fits easily in one task, regardless of its share of the data.
MIN_HOT_ROWS = 10_000
# Maximum number of narrow rows, such as keys or per-segment summaries, to broadcast.
MAX_BROADCAST_ROWS = 500_000


def target_split_count(spark: SparkSession) -> int:
    """Return the number of splits needed for hash partitioning to balance work across tasks."""
    return 4 * parallelism(spark)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that need splitting, and their estimated total row count."""

    hashes: tuple[int, ...] = ()
    rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contains(self, *key: Column | str) -> Column:
        """Return whether the key is hot; never null. A hash collision only splits an extra key."""
        return xxhash64(*key).isin(list(self.hashes))


def find_hot_keys(df: DataFrame, *key: str) -> HotKeys:
    """Find the keys, including null, that account for more than one split's share of ``df``.

    At most :func:`target_split_count` keys can be hot, regardless of data size.
    """
    num_splits = target_split_count(df.sparkSession)
    counts_df = (
        df.select(*key)
        .sample(SAMPLE_RATE, seed=0)
        .select(xxhash64(*key).alias("hash"))
        .rollup("hash")
        .count()
        .where(col("count") >= MIN_HOT_ROWS * SAMPLE_RATE)
        .orderBy(desc("count"))
        .limit(num_splits + 1)
    )
    sample_counts = dict(counts_df.collect())
    sample_size = sample_counts.pop(None, 0)
    hot_counts = {
        key_hash: count
        for key_hash, count in sample_counts.items()
        if count * num_splits > sample_size
    }
    return HotKeys(tuple(hot_counts), int(sum(hot_counts.values()) / SAMPLE_RATE))


def is_worth_splitting(rows: int) -> bool:
    """Return whether the row count is large enough to split across tasks."""
    return rows >= MIN_HOT_ROWS


def is_broadcastable(max_row_count: int) -> bool:
    """Return whether ``max_row_count`` narrow rows are within the broadcast limit."""
    return max_row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, max_row_count: int) -> DataFrame:
    """Add a broadcast hint if the known upper bound on ``df``'s row count is within the limit."""
    return broadcast(df) if is_broadcastable(max_row_count) else df


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has at most one row per value of the join key ``on``.

    Facts with a hot key avoid the shuffle through a broadcast join with one dimension row per hot
    key. The rest use a regular join. Adaptive query execution is no substitute: it splits a skewed
    join only when both sides come straight from a shuffle, which an aggregated side does not.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Pass ``hot`` when the hot keys
    can be detected from a DataFrame that is cheaper to compute than ``facts``.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    if hot is None:
        hot = find_hot_keys(facts, on)
    if not hot:
        return facts.join(dimension, on, how)
    # Hashes depend on the data type, so cast the join key to the fact side's type on both sides.
    is_hot = hot.contains(col(on).try_cast(facts.schema[on].dataType))
    hot_joined_df = facts.where(is_hot).join(
        broadcast(dimension.where(is_hot)), on, how
    )
    return facts.where(~is_hot).join(dimension, on, how).unionByName(hot_joined_df)


def salted_join(
    skewed_df: DataFrame, other_df: DataFrame, on: list[str], salt_columns: list[str]
) -> DataFrame:
    """Inner join with salting, for when ``other_df`` is unbounded per key and unsafe to broadcast.

    Hot-key rows of ``skewed_df`` are salted with a hash of ``salt_columns``, which is deterministic
    across task retries. Matching rows of ``other_df`` are replicated for every salt value.
    """
    hot = find_hot_keys(skewed_df, *on)
    if not hot:
        return skewed_df.join(other_df, on)
    is_hot = hot.contains(
        *(col(name).try_cast(skewed_df.schema[name].dataType) for name in on)
    )
    num_salts = (
        when(is_hot, target_split_count(skewed_df.sparkSession))
        .otherwise(1)
        .cast("bigint")
    )
    salted_df = skewed_df.withColumn("_salt", pmod(xxhash64(*salt_columns), num_salts))
    replicated_df = other_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"]).drop("_salt")
