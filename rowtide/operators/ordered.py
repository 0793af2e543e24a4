"""Skew-resistant window calculations over ordered rows.

A window over ``partitionBy(key)`` sorts all rows of a key in one task, and a single hot key can
account for a third of a change log. This module splits the rows of hot keys into ordered
segments. Each segment is windowed independently and also aggregated to one summary row; a second,
small window over the summaries gives each segment the carry-over from earlier or later segments.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from rowtide.functions.numbers import zero_if_null
from rowtide.operators.skew import (
    HotKeys,
    broadcast_if_small,
    find_hot_keys,
    is_worth_splitting,
    target_split_count,
)

SEGMENT_COLUMN = "_segment"
SAMPLES_PER_SEGMENT = 32

SplitPoint = tuple[int, ...]


@dataclass(frozen=True)
class RunningAggregate:
    """A window calculation over a key's other rows that can be merged across segments.

    ``window`` computes it over sorted rows, ``summary`` aggregates a segment given the value and
    each row's sort key, and ``merge`` combines the segment-local result with the carry-over.
    """

    value: Column
    window: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    descending: bool = False


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(*columns: Column | str) -> RunningAggregate:
    """Return a struct of ``columns`` from the previous row, or null on a key's first row."""
    return RunningAggregate(
        struct(*columns), lambda v, window: lag(v).over(window), max_by, coalesce
    )


def following(*columns: Column | str) -> RunningAggregate:
    """Return a struct of ``columns`` from the next row, or null on a key's last row."""
    return RunningAggregate(
        struct(*columns), lambda v, window: lead(v).over(window), min_by, coalesce
    )


def last_before(value: Column) -> RunningAggregate:
    """Return the last non-null ``value`` among preceding rows."""
    return RunningAggregate(
        value,
        lambda v, window: last(v, ignorenulls=True).over(_preceding_rows(window)),
        lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        coalesce,
    )


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum of ``value`` over preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value,
        lambda v, window: zero_if_null(F.sum(v).over(_preceding_rows(window))),
        lambda v, sort_key: F.sum(v),
        lambda local_sum, carryover: local_sum + zero_if_null(carryover),
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum ``value`` among preceding rows."""
    return RunningAggregate(
        value,
        lambda v, window: F.max(v).over(_preceding_rows(window)),
        lambda v, sort_key: F.max(v),
        greatest,
    )


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum ``value`` among following rows."""
    return RunningAggregate(
        value,
        lambda v, window: F.min(v).over(_preceding_rows(window)),
        lambda v, sort_key: F.min(v),
        least,
        descending=True,
    )


@dataclass(frozen=True)
class KeyOrder:
    """A row ordering within non-null ``keys``, defined by integer columns with no ties.

    ``cuts`` are the split points that divide the rows of ``hot`` keys into segments. Neither
    affects the results.
    """

    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys = HotKeys()
    cuts: Sequence[SplitPoint] = ()

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> KeyOrder:
        """Sample hot keys and split points from ``df``, which need only resemble the scan input."""
        hot_keys = find_hot_keys(df, *keys)
        split_points = (
            _sample_split_points(
                df.where(hot_keys.contains(*keys)), order_by, hot_keys.rows
            )
            if hot_keys
            else ()
        )
        return cls(keys, order_by, hot_keys, split_points)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Drop exact duplicates before a scan.

        Without hot keys this shares the scan's shuffle. With them, the duplicates themselves may
        cause the skew, so they are combined map-side before the shuffle.
        """
        return df.distinct() if self.hot else df.repartition(*self.keys).distinct()

    def scan(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each named running aggregate.

        The result may keep a ``_segment`` column, which lets a subsequent scan reuse the shuffle.
        """
        if not self.cuts:
            return df.withColumns(self._windows(aggregates, self.keys))
        is_hot = self.hot.contains(*self.keys)
        if SEGMENT_COLUMN not in df.columns:
            segment = when(is_hot, _segment_index(self.order, self.cuts)).otherwise(0)
            df = df.withColumn(SEGMENT_COLUMN, segment)
        partition_by = [*self.keys, SEGMENT_COLUMN]
        carryover_df = self._carried(df.where(is_hot), aggregates)
        carryover_df = broadcast_if_small(
            carryover_df, len(self.hot.hashes) * (len(self.cuts) + 1)
        )
        merged_columns = {
            name: agg.merge(col(name), col("_carried")[name])
            for name, agg in aggregates.items()
        }
        return (
            df.withColumns(self._windows(aggregates, partition_by))
            .join(carryover_df, partition_by, "left")
            .withColumns(merged_columns)
            .drop("_carried")
        )

    def _windows(
        self, aggregates: dict[str, RunningAggregate], partition_by: Sequence[str]
    ) -> dict[str, Column]:
        return {
            name: agg.window(
                agg.value, _ordered_window(partition_by, self.order, agg.descending)
            )
            for name, agg in aggregates.items()
        }

    def _carried(
        self, hot_df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Return one row per segment with the carry-over from the key's other segments."""
        sort_key = struct(*self.order)
        summaries_df = hot_df.groupBy(*self.keys, SEGMENT_COLUMN).agg(
            *(
                agg.summary(agg.value, sort_key).alias(name)
                for name, agg in aggregates.items()
            )
        )
        carryover_columns = [
            agg.window(
                col(name), _ordered_window(self.keys, [SEGMENT_COLUMN], agg.descending)
            ).alias(name)
            for name, agg in aggregates.items()
        ]
        return summaries_df.select(
            *self.keys, SEGMENT_COLUMN, struct(carryover_columns).alias("_carried")
        )


def number_rows(
    df: DataFrame,
    order_by: str,
    output_column: str,
    after: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Number rows consecutively in ``output_column`` from ``after + 1``, by a unique ``order_by``.

    Each segment is numbered independently and offset by the sizes of the preceding segments.
    ``df`` is read several times, so materialize it first if it is expensive to compute, and pass
    ``row_count`` if it is known.
    """
    row_count = df.count() if row_count is None else row_count
    split_points = (
        _sample_split_points(df, [order_by], row_count)
        if is_worth_splitting(row_count)
        else []
    )
    segmented_df = df.withColumn(
        SEGMENT_COLUMN, _segment_index([order_by], split_points)
    )
    segment_sizes = (
        dict(segmented_df.groupBy(SEGMENT_COLUMN).count().collect())
        if split_points
        else {}
    )
    offsets = list(
        accumulate(
            (segment_sizes.get(i, 0) for i in range(len(split_points))), initial=after
        )
    )
    offset = get(_array_literal(offsets, "bigint"), col(SEGMENT_COLUMN))
    local_row_number = row_number().over(
        Window.partitionBy(SEGMENT_COLUMN).orderBy(order_by)
    )
    return segmented_df.withColumn(output_column, offset + local_row_number).drop(
        SEGMENT_COLUMN
    )


def _ordered_window(
    partition_by: Sequence[str], order_by: Sequence[str], descending: bool
) -> WindowSpec:
    return Window.partitionBy(*partition_by).orderBy(
        *map(desc if descending else asc, order_by)
    )


def _place(order_by: Sequence[str]) -> Column:
    return struct([col(name).cast("bigint").alias(name) for name in order_by])


def _sample_split_points(
    df: DataFrame, order_by: Sequence[str], row_count: int
) -> list[SplitPoint]:
    """Pick sorted split points from a fixed-size sample to divide about ``row_count`` rows evenly."""
    sample_size = SAMPLES_PER_SEGMENT * target_split_count(df.sparkSession)
    sample_df = df.select(*order_by).sample(
        min(1.0, sample_size / max(row_count, 1)), seed=0
    )
    sort_keys = sorted(tuple(row) for row in sample_df.collect())
    return sorted(set(sort_keys[::SAMPLES_PER_SEGMENT]))


def _segment_index(
    order_by: Sequence[str], split_points: Sequence[SplitPoint]
) -> Column:
    """Count the split points at or before the row's sort key, using binary search."""
    fields_ddl = ", ".join(f"`{name}`: bigint" for name in order_by)
    boundaries = _array_literal(
        [dict(zip(order_by, point)) for point in split_points], f"struct<{fields_ddl}>"
    )
    strides = [
        2**power for power in reversed(range(max(len(split_points).bit_length(), 1)))
    ]
    sort_key = _place(order_by)
    return aggregate(
        _array_literal(strides, "int"),
        lit(0),
        lambda acc, stride: when(
            get(boundaries, acc + stride - 1) <= sort_key, acc + stride
        ).otherwise(acc),
    )


def _array_literal(items: list, item_type: str) -> Column:
    """Build an array literal from one JSON string; ``lit`` would make a JVM call per item."""
    return from_json(lit(json.dumps(items)), f"array<{item_type}>")
