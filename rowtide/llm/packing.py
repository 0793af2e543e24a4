"""Bin packing of document pieces into as few training sequences as possible.

Pieces are hash-partitioned into bounded-size shards, so each shard follows the corpus's length
distribution and sharding costs about one partially filled sequence per shard. Within a shard, the
Martello-Toth reduction first fixes every set of up to three pieces that dominates all other ways
to fill its sequence. The remaining pieces are packed with best-fit decreasing.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from rowtide.llm.columns import unique_column_name
from rowtide.llm.tokens import MAX_SEQUENCE_TOKENS
from rowtide.llm.workers import prepare_workers
from rowtide.session import materialize

SHARD_PIECES = 10_000


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_TOKENS,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``; other columns are passed through.
    Duplicate rows are packed separately, and pieces of equal length are placed in id order.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    id_col = unique_column_name(pieces, "_row")
    # Materialize so that row ids stay stable across task retries.
    indexed = materialize(pieces.withColumn(id_col, monotonically_increasing_id()))
    has_valid_length = col("length").between(1, capacity)
    total, valid_count = indexed.agg(count("*"), count_if(has_valid_length)).first()
    if valid_count < total:
        raise ValueError(
            f"{total - valid_count} pieces do not have 1 to {capacity} tokens"
        )

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        ordered = shard.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", id_col)]
        )
        bin_ids, offsets = place(ordered["length"].to_pylist(), capacity)
        sequence_ids = [(key[0].as_py() << 32) + bin_id for bin_id in bin_ids]
        return pa.table(
            {id_col: ordered[id_col], "sequence_id": sequence_ids, "offset": offsets}
        )

    # Send only keys and lengths to the workers. Token ids stay in the JVM and are joined back later.
    prepare_workers(pieces.sparkSession)
    shard = pmod(xxhash64(id_col), lit(max(1, -(-total // shard_pieces)))).alias(
        "shard"
    )
    shards = indexed.select(shard, id_col, "doc_id", "piece", "length").groupBy("shard")
    assignments = shards.applyInArrow(
        pack_shard, f"{id_col} long, sequence_id long, offset long"
    )
    return indexed.join(assignments, id_col).drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def place(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack ``lengths`` into bins and return each item's bin id and offset within that bin."""
    fixed_bins, remaining = reduce_instance(lengths, capacity)
    indices_by_length = defaultdict(list)
    for index in reversed(range(len(lengths))):
        indices_by_length[lengths[index]].append(index)
    bin_ids = [0] * len(lengths)
    offsets = [0] * len(lengths)
    for bin_id, contents in enumerate(
        fixed_bins + best_fit_decreasing(remaining, capacity)
    ):
        offset = 0
        for length in contents:
            index = indices_by_length[length].pop()
            bin_ids[index], offsets[index] = bin_id, offset
            offset += length
    return bin_ids, offsets


def reduce_instance(
    lengths: Sequence[int], capacity: int
) -> tuple[list[list[int]], list[int]]:
    """Return bins guaranteed to be part of an optimal packing, and the remaining lengths."""
    remaining, fixed_bins = sorted(lengths), []
    for length in sorted(set(lengths), reverse=True):
        while (pos := bisect_right(remaining, length) - 1) >= 0 and remaining[
            pos
        ] == length:
            del remaining[pos]
            dominant_indices = _dominant_partners(remaining, capacity - length)
            if dominant_indices is None:
                remaining.insert(pos, length)
                break
            fixed_bins.append(
                [length, *(remaining.pop(index) for index in dominant_indices)]
            )
    return fixed_bins, remaining


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Put each length, longest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        pos = bisect_left(open_bins, (length, 0))
        if pos == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_id = open_bins.pop(pos)
        bins[bin_id].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def _dominant_partners(lengths: list[int], free_space: int) -> list[int] | None:
    """Return the descending indices of a dominant feasible set, or None if none can be proven.

    ``lengths`` must be sorted. Set A dominates set B if B's items can be partitioned into groups
    that each fit in the space of a separate item of A. Swapping B for A then never adds a bin.
    """
    largest = bisect_right(lengths, free_space) - 1
    if largest < 0:
        return []
    if (
        lengths[largest] == free_space
        or largest == 0
        or lengths[0] + lengths[1] > free_space
    ):
        return [largest]
    if largest >= 2 and sum(lengths[:3]) <= free_space:
        return None
    max_pair_sum = max(_pair_sums(lengths, free_space, largest))
    if lengths[largest] >= max_pair_sum:
        return [largest]
    second = bisect_right(lengths, free_space - lengths[largest], hi=largest) - 1
    if second < 0 or lengths[largest] + lengths[second] < max_pair_sum:
        return None
    # Any non-dominated pair must have both items between these two indices.
    if largest - second <= 2 or lengths[second + 1] + lengths[second + 2] > free_space:
        return [largest, second]
    return None


def _pair_sums(lengths: list[int], free_space: int, first: int) -> Iterator[int]:
    """Yield each distinct length, from ``first`` down, plus the largest earlier item that fits."""
    while first > 0:
        second = bisect_right(lengths, free_space - lengths[first], hi=first) - 1
        if second >= 0:
            yield lengths[first] + lengths[second]
        if second == first - 1:
            return
        first = bisect_left(lengths, lengths[first]) - 1
